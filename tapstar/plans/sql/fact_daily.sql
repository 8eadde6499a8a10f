SELECT jour, id_arret_jointure AS id_point, id_jointure_type, NULL::VARCHAR AS id_groupe_lignes,
       categorie_titre, nb_validations, is_truncated, mode_reseau
FROM silver_rail_daily
UNION ALL
SELECT jour, NULL, NULL, id_ligne_jointure, categorie_titre, nb_validations, is_truncated, mode_reseau
FROM silver_surface_daily
