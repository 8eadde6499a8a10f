WITH uses AS MATERIALIZED (
    SELECT id_jointure_type, id_arret_jointure,
           nullif(regexp_extract(transporteur_id || ':' || reseau_id || ':' || arret_code_stif, '^\d+:\d+:\d+$'), '') AS code,
           parent.id AS as_stop,
           if(id_jointure_type = 'ARRET', NULL, own.id) AS as_zone
    FROM silver_rail_daily
    LEFT JOIN silver_reference_stops s ON s.id = id_arret_jointure
    LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
    LEFT JOIN silver_interchange_zones parent ON parent.id = a.zone_correspondance_id
    LEFT JOIN silver_interchange_zones own ON own.id = id_arret_jointure
    WHERE id_arret_jointure IS NOT NULL
), homes AS (
    SELECT code, as_stop AS by_code
    FROM uses
    WHERE id_jointure_type = 'ARRET' AND as_stop IS NOT NULL
    GROUP BY code, as_stop
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, as_stop) = 1
), votes AS (
    SELECT id_jointure_type, id_arret_jointure, by_code
    FROM uses JOIN homes USING (code)
    GROUP BY id_jointure_type, id_arret_jointure, by_code
    QUALIFY row_number() OVER (PARTITION BY id_jointure_type, id_arret_jointure ORDER BY count(*) DESC, by_code) = 1
)
SELECT id_jointure_type, id_arret_jointure,
       CASE basis WHEN 'STOP' THEN as_stop WHEN 'ZONE' THEN as_zone WHEN 'STOP_CODE' THEN by_code END AS zone_id,
       basis,
       count(*) AS n_rows
FROM (
    SELECT *,
           CASE WHEN NOT regexp_full_match(id_arret_jointure, '\d+') THEN 'NONE'
                WHEN by_code = as_stop AND by_code <> as_zone THEN 'STOP'
                WHEN as_zone IS NOT NULL THEN 'ZONE'
                WHEN as_stop IS NOT NULL THEN 'STOP'
                WHEN by_code IS NOT NULL THEN 'STOP_CODE'
                ELSE 'NONE' END AS basis
    FROM uses LEFT JOIN votes USING (id_jointure_type, id_arret_jointure)
)
GROUP BY ALL
