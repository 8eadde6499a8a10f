SELECT coalesce(id_jointure_type, 'LIGNE') AS point_type,
       coalesce(id_point, id_groupe_lignes) AS point_id,
       jour,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       count(*) FILTER (is_truncated) AS n_masked,
       total_validations + 4 * n_masked AS upper_bound
FROM fact_daily
WHERE jour IS NOT NULL AND point_id IS NOT NULL
GROUP BY point_type, point_id, jour
