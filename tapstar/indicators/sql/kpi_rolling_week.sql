SELECT point_type, point_id, jour,
       count(*) OVER seven_days AS days_in_week,
       (sum(total_validations) OVER seven_days)::BIGINT AS week_validations,
       avg(total_validations) OVER seven_days AS week_mean,
       (sum(total_validations) OVER this_year)::BIGINT AS year_to_date
FROM kpi_daily_totals
WINDOW seven_days AS (PARTITION BY point_type, point_id ORDER BY jour RANGE INTERVAL 6 DAYS PRECEDING),
       this_year AS (PARTITION BY point_type, point_id, year(jour) ORDER BY jour)
