SELECT *
FROM (VALUES
    ('arret_transporteur', (SELECT count(*) FROM operator_stops), (SELECT count(*) FROM silver_operator_stops)),
    ('arret_reference', (SELECT count(*) FROM reference_stops), (SELECT count(*) FROM silver_reference_stops)),
    ('zone_arrets', (SELECT count(*) FROM stop_areas), (SELECT count(*) FROM silver_stop_areas)),
    ('zone_correspondance', (SELECT count(*) FROM interchange_zones), (SELECT count(*) FROM silver_interchange_zones)),
    ('ligne', (SELECT count(*) FROM transit_lines), (SELECT count(*) FROM silver_lines)),
    ('transporteur', (SELECT count(*) FROM transit_operators), (SELECT count(*) FROM silver_operators))
) AS report(table_name, n_raw_rows, n_rows)
