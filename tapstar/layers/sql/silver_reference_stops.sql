SELECT * EXCLUDE (_ingested_at, preference) FROM reference_stop_versions WHERE preference = 1
