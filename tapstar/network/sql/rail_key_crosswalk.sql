WITH counted AS (
    SELECT transporteur_id, reseau_id, arret_code_stif, id_jointure_type AS era, id_arret_jointure AS id, count(*) AS n
    FROM silver_rail_daily
    WHERE COLUMNS(['transporteur_id', 'reseau_id', 'arret_code_stif', 'id_arret_jointure']) IS NOT NULL
    GROUP BY ALL
), codes AS (
    SELECT transporteur_id, reseau_id, arret_code_stif,
           first(id ORDER BY n DESC, id) FILTER (era = 'ARRET') AS key_arret,
           first(id ORDER BY n DESC, id) FILTER (era = 'ZDC_A_CONFIRMER') AS key_zdc,
           first(id ORDER BY n DESC, id) FILTER (era = 'INCONNU_2025') AS key_2025
    FROM counted
    GROUP BY ALL
)
SELECT codes.*,
       a.zone_correspondance_id AS parent_zone_id,
       CASE WHEN key_arret IS NULL OR key_zdc IS NULL THEN 'UNDECIDED'
            WHEN key_zdc = key_arret AND key_zdc = parent_zone_id THEN 'BOTH'
            WHEN key_zdc = key_arret THEN 'RENAMED'
            WHEN key_zdc = parent_zone_id THEN 'ZONE'
            ELSE 'OTHER' END AS verdict
FROM codes
LEFT JOIN silver_reference_stops s ON s.id = key_arret
LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
