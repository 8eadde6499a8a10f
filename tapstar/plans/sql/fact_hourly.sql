SELECT id_arret_jointure AS id_point, id_jointure_type, NULL::VARCHAR AS id_groupe_lignes,
       cat_jour, tranche_horaire, pourcentage_validations, mode_reseau
FROM silver_rail_hourly
UNION ALL
SELECT NULL, NULL, id_ligne_jointure, cat_jour, tranche_horaire, pourcentage_validations, mode_reseau
FROM silver_surface_hourly
