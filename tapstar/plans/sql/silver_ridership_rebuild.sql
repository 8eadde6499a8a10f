SELECT * FROM qc_null_keys
