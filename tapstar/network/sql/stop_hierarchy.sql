SELECT o.id AS operator_stop_id, o.nom AS operator_stop_name,
       s.id AS stop_id, s.nom AS stop_name,
       a.id AS area_id, a.nom AS area_name,
       z.id AS zone_id, z.nom AS zone_name,
       list_count([s.id, a.id, z.id])::INTEGER AS levels_found
FROM silver_operator_stops o
LEFT JOIN silver_reference_stops s ON s.id = o.arret_reference_id
LEFT JOIN silver_stop_areas a ON a.id = s.zone_arrets_id
LEFT JOIN silver_interchange_zones z ON z.id = a.zone_correspondance_id
