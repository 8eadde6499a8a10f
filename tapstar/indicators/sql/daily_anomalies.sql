SELECT point_type, point_id, jour, cat_jour, total_validations, median_validations,
       if(total_validations > median_validations, 'HIGH', 'LOW') AS direction
FROM kpi_daily_totals
JOIN calendar_day_category USING (jour)
JOIN kpi_typical_day USING (point_type, point_id, cat_jour)
WHERE annee = year(jour) AND n_days >= 8 AND median_validations > 0
  AND (total_validations > 3 * median_validations OR 3 * total_validations < median_validations)
