WITH slots AS (
    SELECT point_type AS id_jointure_type, point_id AS id_arret_jointure, cat_jour, tranche_horaire, mean_percent,
           sum(mean_percent) OVER (PARTITION BY point_type, point_id, cat_jour) AS placed
    FROM slot_percents
    WHERE mean_percent > 0
), shares AS (
    SELECT id_jointure_type, id_arret_jointure, cat_jour, tranche_horaire, mean_percent / greatest(placed, 100) AS share
    FROM slots
    UNION ALL
    SELECT DISTINCT id_jointure_type, id_arret_jointure, cat_jour, NULL, 1 - placed / 100
    FROM slots
    WHERE 1 - placed / 100 > 1e-9
)
SELECT zone_id, year(jour)::INTEGER AS annee, cat_jour, tranche_horaire,
       sum(coalesce(nb_validations, 0) * coalesce(share, 1)) AS estimated_validations
FROM silver_rail_daily
LEFT JOIN calendar_day_category USING (jour)
LEFT JOIN rail_key_resolution USING (id_jointure_type, id_arret_jointure)
LEFT JOIN shares USING (id_jointure_type, id_arret_jointure, cat_jour)
WHERE jour IS NOT NULL
GROUP BY ALL
