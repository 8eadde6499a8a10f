SELECT mode_reseau, jour, coalesce(id_point, id_groupe_lignes) AS point_id, categorie_titre,
       count(*) AS n_rows,
       count(DISTINCT nb_validations) AS n_distinct_counts,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
FROM fact_daily
WHERE jour IS NOT NULL AND point_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
