SELECT object_name, mode_reseau, count(*) AS n_rows
FROM (
    SELECT 'fait_validation_jour' AS object_name, mode_reseau FROM fact_daily
    UNION ALL
    SELECT 'fait_profil_horaire' AS object_name, mode_reseau FROM fact_hourly
    UNION ALL
    SELECT 'kpi_validations_mensuelles_par_mode' AS object_name, mode_reseau FROM kpi_monthly_by_mode
    UNION ALL
    SELECT 'kpi_top_arrets_ferres' AS object_name, 'FER' FROM kpi_top_stops
    UNION ALL
    SELECT 'kpi_profil_horaire_moyen' AS object_name, mode_reseau FROM kpi_hourly_profile
)
GROUP BY ALL
