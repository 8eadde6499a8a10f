-- Rail rows with the one place that has their key at its own granularity.
SELECT jour, nb_validations, place.*
FROM fact_daily JOIN dim_stop_or_zone place ON id = id_point AND granularite = id_jointure_type
