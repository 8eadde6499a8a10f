SELECT *, estimated_validations / nullif(sum(estimated_validations) OVER (PARTITION BY mode_reseau, cat_jour), 0) AS share
FROM (
    SELECT mode_reseau, cat_jour, tranche_horaire,
           sum(total_validations * mean_percent / 100) AS estimated_validations,
           count(DISTINCT (point_type, point_id)) AS n_points
    FROM kpi_daily_totals
    JOIN calendar_day_category USING (jour)
    JOIN slot_percents USING (point_type, point_id, cat_jour)
    GROUP BY ALL
)
