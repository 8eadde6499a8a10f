WITH RECURSIVE uses AS MATERIALIZED (
    SELECT DISTINCT id_jointure_type, id_arret_jointure,
           id_jointure_type || ':' || id_arret_jointure AS rail_key,
           [transporteur_id, reseau_id, arret_code_stif] AS code
    FROM silver_rail_daily
    WHERE regexp_full_match(COLUMNS(['transporteur_id', 'reseau_id', 'arret_code_stif', 'id_arret_jointure']), '\d+')
), links AS MATERIALIZED (
    SELECT DISTINCT a.rail_key AS from_key, b.rail_key AS to_key FROM uses a JOIN uses b USING (code)
), reached(origin, rail_key) AS (
    SELECT rail_key, rail_key FROM uses
    UNION
    SELECT origin, to_key FROM reached JOIN links ON from_key = rail_key WHERE origin < to_key
)
SELECT DISTINCT id_jointure_type, id_arret_jointure, station_id,
       count(DISTINCT rail_key) OVER (PARTITION BY station_id) AS n_keys,
       count(DISTINCT code) OVER (PARTITION BY station_id) AS n_codes
FROM uses JOIN (SELECT rail_key, min(origin) AS station_id FROM reached GROUP BY ALL) USING (rail_key)
