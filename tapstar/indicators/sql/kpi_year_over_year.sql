SELECT *, CASE WHEN previous_validations > 0 THEN total_validations / previous_validations - 1 END AS growth
FROM (
    SELECT point_type, point_id, year(later.jour)::INTEGER AS annee,
           count(*) AS n_days,
           sum(later.total_validations)::BIGINT AS total_validations,
           sum(earlier.total_validations)::BIGINT AS previous_validations
    FROM kpi_daily_totals later JOIN kpi_daily_totals earlier USING (point_type, point_id)
    WHERE earlier.jour = later.jour - 364
    GROUP BY ALL
)
