WITH expected AS (
    SELECT point_type, point_id, jour, total_validations FROM kpi_daily_totals
    UNION ALL
    SELECT point_type, point_id, jour + unnest(range(1, step))::INTEGER, NULL
    FROM (SELECT *, lead(jour) OVER (PARTITION BY point_type, point_id ORDER BY jour) - jour AS step FROM kpi_daily_totals)
    WHERE step <= 8
), hit_days AS (
    SELECT if(point_type = 'LIGNE', 'SURFACE', 'FER') AS mode_reseau, jour,
           count(*) AS n_points,
           count(*) FILTER (3 * total_validations < median_validations) AS n_low,
           count(*) FILTER (total_validations IS NULL) AS n_silent,
           sum(median_validations - coalesce(total_validations, 0)) AS lost
    FROM expected
    JOIN calendar_day_category USING (jour)
    JOIN kpi_typical_day USING (point_type, point_id, cat_jour)
    WHERE annee = year(jour) AND n_days >= 8 AND median_validations > 0
    GROUP BY ALL
    HAVING n_low + n_silent >= 3 AND 3 * (n_low + n_silent) >= n_points
), starts AS (
    SELECT mode_reseau, jour AS first_day FROM hit_days EXCEPT SELECT mode_reseau, jour + 1 FROM hit_days
)
SELECT d.mode_reseau, first_day,
       max(jour) AS last_day,
       max(n_low + n_silent) AS n_points_hit,
       max(n_low) AS n_points_low,
       max(n_silent) AS n_points_silent,
       sum(n_low + n_silent) / sum(n_points) AS share_hit,
       sum(lost) AS lost_validations
FROM hit_days d ASOF JOIN starts s ON s.mode_reseau = d.mode_reseau AND first_day <= jour
GROUP BY ALL
