SELECT mode_reseau, cat_jour, tranche_horaire, avg(pourcentage_validations) AS pourcentage_validations_moyen
FROM fact_hourly
GROUP BY ALL
