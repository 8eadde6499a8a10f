SELECT table_name,
       _period_label,
       count(*) AS nb_lignes,
       count(DISTINCT _source_file) AS n_files,
       count(DISTINCT (_source_file, _ingested_at)) AS n_loads,
       max(_ingested_at) AS last_ingested_at
FROM all_raw_ridership
GROUP BY ALL
