SELECT *, if(nb_null = 0, 'OK', 'A INVESTIGUER') AS statut
FROM (
    SELECT 'frequentation_ferre', 'id_arret_jointure', count(*), count(*) - count(id_arret_jointure)
    FROM silver_rail_daily
    UNION ALL
    SELECT 'frequentation_surface', 'id_ligne_jointure', count(*), count(*) - count(id_ligne_jointure)
    FROM silver_surface_daily
    UNION ALL
    SELECT 'profil_horaire_ferre', 'id_arret_jointure', count(*), count(*) - count(id_arret_jointure)
    FROM silver_rail_hourly
    UNION ALL
    SELECT 'profil_horaire_surface', 'id_ligne_jointure', count(*), count(*) - count(id_ligne_jointure)
    FROM silver_surface_hourly
) AS report(table_name, key_column, n_rows, nb_null)
