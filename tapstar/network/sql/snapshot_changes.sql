WITH loads AS (
    SELECT _ingested_at AS snapshot_at, lag(_ingested_at) OVER (ORDER BY _ingested_at) AS previous
    FROM (SELECT DISTINCT _ingested_at FROM operator_stops)
    QUALIFY previous IS NOT NULL
), chosen AS (
    SELECT * FROM operator_stop_versions QUALIFY preference = min(preference) OVER (PARTITION BY id, _ingested_at)
), compared AS (
    SELECT snapshot_at,
           id,
           CASE WHEN a.preference IS NULL THEN 'ADDED' WHEN b.preference IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
               AS change,
           concat_ws(
               ',',
               if(a.arret_reference_id IS DISTINCT FROM b.arret_reference_id, 'arret_reference_id', NULL),
               if(a.code_insee_commune IS DISTINCT FROM b.code_insee_commune, 'code_insee_commune', NULL),
               if(a.commune IS DISTINCT FROM b.commune, 'commune', NULL),
               if(a.derniere_modification IS DISTINCT FROM b.derniere_modification, 'derniere_modification', NULL),
               if(a.geopoint IS DISTINCT FROM b.geopoint, 'geopoint', NULL),
               if(a.mode IS DISTINCT FROM b.mode, 'mode', NULL),
               if(a.nom IS DISTINCT FROM b.nom, 'nom', NULL),
               if(a.version IS DISTINCT FROM b.version, 'version', NULL),
               if(a.x_lambert93 IS DISTINCT FROM b.x_lambert93, 'x_lambert93', NULL),
               if(a.y_lambert93 IS DISTINCT FROM b.y_lambert93, 'y_lambert93', NULL),
               if(a.zone_tarifaire IS DISTINCT FROM b.zone_tarifaire, 'zone_tarifaire', NULL)
           ) AS differing
    FROM (FROM chosen JOIN loads ON _ingested_at = previous) a
    FULL JOIN (FROM chosen JOIN loads ON _ingested_at = snapshot_at) b USING (snapshot_at, id)
)
SELECT snapshot_at, id, change, if(change = 'CHANGED', differing, NULL) AS changed_columns
FROM compared
WHERE change <> 'CHANGED' OR differing <> ''
