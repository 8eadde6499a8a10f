SELECT * EXCLUDE (_ingested_at, preference) FROM interchange_zone_versions WHERE preference = 1
