SELECT month_start, level, place_id, coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
FROM (
    SELECT date_trunc('month', jour)::DATE AS month_start,
           unnest(['STOP', 'AREA', 'ZONE', 'NETWORK']) AS level,
           unnest([s.id, a.id, z.id, NULL]) AS place_id,
           nb_validations
    FROM fact_daily
    LEFT JOIN silver_reference_stops s ON s.id = if(id_jointure_type = 'ARRET', id_point, NULL)
    LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
    LEFT JOIN silver_interchange_zones z
        ON z.id = if(id_jointure_type = 'ZDC_A_CONFIRMER', id_point, a.zone_correspondance_id)
    WHERE mode_reseau = 'FER' AND jour IS NOT NULL
)
GROUP BY ALL
