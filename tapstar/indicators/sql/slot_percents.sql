SELECT coalesce(id_jointure_type, 'LIGNE') AS point_type,
       coalesce(id_point, id_groupe_lignes) AS point_id,
       mode_reseau, cat_jour, tranche_horaire,
       avg(pourcentage_validations) AS mean_percent
FROM fact_hourly
WHERE point_id IS NOT NULL AND COLUMNS(['cat_jour', 'tranche_horaire', 'pourcentage_validations']) IS NOT NULL
GROUP BY ALL
