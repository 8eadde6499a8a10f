SELECT year(jour)::INTEGER AS annee, zone_id, z.nom,
       count(DISTINCT id_jointure_type || ':' || id_arret_jointure) AS n_keys,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
FROM silver_rail_daily
LEFT JOIN rail_key_resolution USING (id_jointure_type, id_arret_jointure)
LEFT JOIN silver_interchange_zones z ON z.id = zone_id
WHERE jour IS NOT NULL
GROUP BY ALL
