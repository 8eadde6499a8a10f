SELECT 'rail_daily_raw' AS table_name, * FROM rail_daily_raw
UNION ALL BY NAME
SELECT 'surface_daily_raw' AS table_name, * FROM surface_daily_raw
UNION ALL BY NAME
SELECT 'rail_hourly_raw' AS table_name, * FROM rail_hourly_raw
UNION ALL BY NAME
SELECT 'surface_hourly_raw' AS table_name, * FROM surface_hourly_raw
