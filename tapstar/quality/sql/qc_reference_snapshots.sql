WITH per_id(table_name, _ingested_at, id, n_rows, n_contents) AS (
    SELECT 'operator_stops', _ingested_at, artid, count(*), count(DISTINCT t) FROM operator_stops t GROUP BY ALL
    UNION ALL
    SELECT 'reference_stops', _ingested_at, arrid, count(*), count(DISTINCT t) FROM reference_stops t GROUP BY ALL
    UNION ALL
    SELECT 'stop_areas', _ingested_at, zdaid, count(*), count(DISTINCT t) FROM stop_areas t GROUP BY ALL
    UNION ALL
    SELECT 'interchange_zones', _ingested_at, zdcid, count(*), count(DISTINCT t) FROM interchange_zones t GROUP BY ALL
    UNION ALL
    SELECT 'transit_lines', _ingested_at, id_line, count(*), count(DISTINCT t) FROM transit_lines t GROUP BY ALL
    UNION ALL
    SELECT 'transit_operators', _ingested_at, operatorref, count(*), count(DISTINCT t) FROM transit_operators t GROUP BY ALL
)
SELECT table_name,
       _ingested_at,
       sum(n_rows)::BIGINT AS n_rows,
       count(id) AS n_ids,
       count(id) FILTER (n_contents > 1) AS n_conflicting_ids,
       (day - lag(day) OVER (PARTITION BY table_name ORDER BY _ingested_at))::INTEGER AS days_since_previous
FROM (SELECT *, make_timestamp(epoch_us(_ingested_at))::DATE AS day FROM per_id)
GROUP BY table_name, _ingested_at, day
