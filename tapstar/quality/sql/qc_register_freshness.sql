SELECT *
FROM (
    SELECT 'operator_stops', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM operator_stops
    UNION ALL
    SELECT 'reference_stops', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM reference_stops
    UNION ALL
    SELECT 'stop_areas', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM stop_areas
    UNION ALL
    SELECT 'interchange_zones', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM interchange_zones
    UNION ALL
    SELECT 'transit_lines', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM transit_lines
    UNION ALL
    SELECT 'transit_operators', count(*), max(_ingested_at), count(DISTINCT _ingested_at) FROM transit_operators
) AS report(table_name, nb_lignes, derniere_ingestion, n_snapshots)
