WITH edits AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT 0, id, derniere_modification, nom, arret_reference_id, preference FROM operator_stop_versions
        UNION ALL SELECT 1, id, derniere_modification, nom, zone_arrets_id, preference FROM reference_stop_versions
        UNION ALL SELECT 2, id, derniere_modification, nom, zone_correspondance_id, preference FROM stop_area_versions
        UNION ALL SELECT 3, id, derniere_modification, nom, NULL, preference FROM interchange_zone_versions
    ) AS every(depth, id, since, nom, up, preference)
    WHERE since IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY depth, id, since)
), moments AS (
    SELECT DISTINCT o.id, unnest([o.since, s.since, a.since, z.since]) AS moment
    FROM edits o
    LEFT JOIN edits s ON s.depth = 1 AND s.id = o.up
    LEFT JOIN edits a ON a.depth = 2 AND a.id = s.up
    LEFT JOIN edits z ON z.depth = 3 AND z.id = a.up
    WHERE o.depth = 0
), changes AS (
    SELECT m.id AS operator_stop_id, moment AS valid_from,
           {'operator_stop_name': o.nom, 'stop_id': s.id, 'stop_name': s.nom, 'area_id': a.id, 'area_name': a.nom,
            'zone_id': z.id, 'zone_name': z.nom, 'levels_found': list_count([s.id, a.id, z.id])::INTEGER} AS path
    FROM moments m
    ASOF JOIN (FROM edits WHERE depth = 0) o ON o.id = m.id AND o.since <= moment
    ASOF LEFT JOIN (FROM edits WHERE depth = 1) s ON s.id = o.up AND s.since <= moment
    ASOF LEFT JOIN (FROM edits WHERE depth = 2) a ON a.id = s.up AND a.since <= moment
    ASOF LEFT JOIN (FROM edits WHERE depth = 3) z ON z.id = a.up AND z.since <= moment
    QUALIFY path IS DISTINCT FROM lag(path) OVER (PARTITION BY m.id ORDER BY moment)
)
SELECT operator_stop_id, valid_from,
       lead(valid_from) OVER (PARTITION BY operator_stop_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current,
       path.*
FROM changes
