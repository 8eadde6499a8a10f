SELECT * EXCLUDE (_ingested_at, preference) FROM stop_area_versions WHERE preference = 1
