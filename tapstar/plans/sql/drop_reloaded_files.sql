SELECT table_name,
       _source_file,
       count(DISTINCT _ingested_at) AS n_loads,
       kept_load,
       count(*) FILTER (_ingested_at = kept_load) AS rows_kept,
       count(*) FILTER (_ingested_at < kept_load) AS rows_dropped
FROM (SELECT *, max(_ingested_at) OVER (PARTITION BY table_name, _source_file) AS kept_load FROM all_raw_ridership)
GROUP BY ALL
