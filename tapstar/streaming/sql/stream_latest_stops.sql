SELECT id, version, nom, commune, mode, arret_reference_id, derniere_modification,
       max(_ingested_at) OVER (PARTITION BY id) AS last_seen_at
FROM operator_stop_versions
QUALIFY preference = 1
