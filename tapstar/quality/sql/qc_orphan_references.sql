SELECT *, if(parent_id IS NULL, 'MISSING', 'UNKNOWN') AS problem
FROM (
    SELECT 'OPERATOR_STOP', c.id, c.arret_reference_id
    FROM silver_operator_stops c ANTI JOIN silver_reference_stops p ON p.id = c.arret_reference_id
    UNION ALL
    SELECT 'STOP', c.id, c.zone_arrets_id
    FROM silver_reference_stops c ANTI JOIN silver_stop_areas p ON p.id = c.zone_arrets_id
    UNION ALL
    SELECT 'AREA', c.id, c.zone_correspondance_id
    FROM silver_stop_areas c ANTI JOIN silver_interchange_zones p ON p.id = c.zone_correspondance_id
    UNION ALL
    SELECT 'LINE', c.id, c.transporteur_id
    FROM silver_lines c ANTI JOIN silver_operators p ON p.id = c.transporteur_id
) AS orphan(link, child_id, parent_id)
