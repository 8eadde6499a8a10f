SELECT jour, mode_reseau, tranche_horaire,
       sum(total_validations * mean_percent / 100) AS estimated_validations,
       count(*) AS n_points
FROM kpi_daily_totals
JOIN calendar_day_category USING (jour)
JOIN slot_percents USING (point_type, point_id, cat_jour)
GROUP BY ALL
