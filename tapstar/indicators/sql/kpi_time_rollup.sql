SELECT ['DAY', 'MONTH', 'YEAR', 'TOTAL'][1 + grouping(day) + grouping(month) + grouping(year)] AS level,
       coalesce(day, month, year)::DATE AS period_start,
       coalesce(network, 'ALL') AS mode_reseau,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       count(*) FILTER (is_truncated) AS n_masked,
       count(DISTINCT jour) AS n_days
FROM (
    SELECT *, mode_reseau AS network, jour AS day, date_trunc('month', jour) AS month, date_trunc('year', jour) AS year
    FROM fact_daily
    WHERE jour IS NOT NULL
)
GROUP BY ROLLUP (year, month, day), ROLLUP (network)
HAVING count(*) > 0
