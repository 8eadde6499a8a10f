WITH placed AS (
    SELECT unnest(['AREA', 'ZONE']) AS level, unnest([a.id, z.id]) AS place_id,
           unnest([a.nom, z.nom]) AS nom, unnest([a.commune, z.commune]) AS commune,
           jour, nb_validations, is_truncated
    FROM silver_rail_daily
    LEFT JOIN rail_key_resolution USING (id_jointure_type, id_arret_jointure)
    LEFT JOIN silver_interchange_zones z ON z.id = zone_id
    LEFT JOIN silver_reference_stops s ON s.id = if(id_jointure_type = 'ARRET', id_arret_jointure, NULL)
    LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
)
SELECT level, place_id, date_trunc('month', jour)::DATE AS month_start, cat_jour, nom, commune,
       count(DISTINCT jour) AS n_days,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       count(*) FILTER (is_truncated) AS n_masked
FROM placed LEFT JOIN calendar_day_category USING (jour)
WHERE jour IS NOT NULL
GROUP BY ALL
