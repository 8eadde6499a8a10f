SELECT mode_reseau, _source_file, transporteur_id, reseau_id,
       coalesce(arret_code_stif, ligne_code_stif) AS code,
       cat_jour,
       round(sum(pourcentage_validations), 2) AS total_percent,
       count(*) AS n_rows,
       count(DISTINCT tranche_horaire) AS n_slots
FROM (FROM silver_rail_hourly UNION ALL BY NAME FROM silver_surface_hourly)
GROUP BY ALL
HAVING total_percent IS NULL OR total_percent < 99 OR total_percent > 101
