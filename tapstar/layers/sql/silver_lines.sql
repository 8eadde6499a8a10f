SELECT * EXCLUDE (privatecode, _ingested_at, preference) FROM line_versions WHERE preference = 1
