WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_id, to_id FROM stop_distances WHERE metres <= 150
), reached(origin, stop_id) AS (
    SELECT from_id, from_id FROM links
    UNION
    SELECT origin, to_id FROM reached JOIN links ON from_id = stop_id WHERE origin < to_id
), members AS (
    SELECT stop_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT stop_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS n_stops,
       count(DISTINCT a.zone_correspondance_id) OVER (PARTITION BY cluster_id) AS n_zones
FROM members
JOIN silver_reference_stops s ON s.id = stop_id
LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
