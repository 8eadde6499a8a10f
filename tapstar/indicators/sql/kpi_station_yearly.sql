SELECT station_id,
       year(jour)::INTEGER AS annee,
       count(DISTINCT jour) AS n_days,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       total_validations / n_days AS daily_mean
FROM silver_rail_daily LEFT JOIN station_identity USING (id_jointure_type, id_arret_jointure)
WHERE jour IS NOT NULL
GROUP BY station_id, annee
