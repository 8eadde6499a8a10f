SELECT date_trunc('month', jour)::TIMESTAMP AS mois,
       mode_reseau,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       count(*) FILTER (is_truncated) AS nb_lignes_tronquees_moins_de_5
FROM fact_daily
GROUP BY ALL
