SELECT date_trunc('week', jour)::DATE AS week_start, reseau_commercial, mode,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       count(*) AS n_rows
FROM silver_surface_daily LEFT JOIN dim_line ON id_groupe_lignes = id_ligne_jointure
WHERE jour IS NOT NULL
GROUP BY ALL
