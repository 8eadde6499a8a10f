WITH covered AS (
    SELECT table_name,
           4 * label[:4]::INTEGER - 1
               + unnest(if(label[5] = 'T', [label[6]::INTEGER], [2 * label[6]::INTEGER - 1, 2 * label[6]::INTEGER])) AS n
    FROM (SELECT DISTINCT table_name, _period_label AS label FROM all_raw_ridership)
    WHERE regexp_full_match(label, '\d{4}(S[12]|T[1-4])')
)
SELECT table_name,
       (n // 4) || 'T' || (n % 4 + 1) AS quarter,
       count(covered.n) AS n_periods,
       ['MISSING', 'COVERED', 'OVERLAP'][n_periods + 1] AS status
FROM (
    SELECT unnest(['rail_daily_raw', 'surface_daily_raw', 'rail_hourly_raw', 'surface_hourly_raw']) AS table_name, n
    FROM (SELECT unnest(generate_series(min(n), max(n))) AS n FROM covered)
)
LEFT JOIN covered USING (table_name, n)
GROUP BY table_name, n
