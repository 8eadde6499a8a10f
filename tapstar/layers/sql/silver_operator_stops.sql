SELECT * EXCLUDE (_ingested_at, preference) FROM operator_stop_versions WHERE preference = 1
