SELECT point_type, point_id, year(jour)::INTEGER AS annee, cat_jour,
       count(*) AS n_days,
       avg(total_validations) AS mean_validations,
       median(total_validations::DOUBLE) AS median_validations
FROM kpi_daily_totals JOIN calendar_day_category USING (jour)
GROUP BY ALL
