SELECT dimension, key_value, count(*) AS n_rows, coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       min(jour) AS first_day, max(jour) AS last_day
FROM (
    SELECT 'STOP' AS dimension, id_point AS key_value, jour, nb_validations
    FROM fact_daily ANTI JOIN dim_stop_or_zone ON id = id_point
    WHERE mode_reseau = 'FER'
    UNION ALL
    SELECT 'LINE', id_groupe_lignes, jour, nb_validations
    FROM fact_daily ANTI JOIN dim_line USING (id_groupe_lignes)
    WHERE mode_reseau = 'SURFACE'
    UNION ALL
    SELECT 'FARE', categorie_titre, jour, nb_validations
    FROM fact_daily ANTI JOIN documented_fares ON fare = categorie_titre
)
GROUP BY ALL
