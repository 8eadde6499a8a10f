SELECT 'dim_temps' AS table_name, count(*) AS n_rows, count(DISTINCT jour) AS n_ids FROM dim_calendar
UNION ALL
SELECT 'dim_arret_ou_zone' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM dim_stop_or_zone
UNION ALL
SELECT 'dim_ligne' AS table_name, count(*) AS n_rows, count(DISTINCT id_groupe_lignes) AS n_ids FROM dim_line
UNION ALL
SELECT 'dim_transporteur' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM silver_operators
UNION ALL
SELECT 'dim_titre_transport' AS table_name, count(*) AS n_rows, count(DISTINCT fare) AS n_ids FROM documented_fares
