SELECT nom AS nom_arret, commune, granularite, coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
FROM fact_daily, dim_stop_or_zone
WHERE id = id_point AND id_jointure_type <> 'INCONNU_2025'
GROUP BY ALL
