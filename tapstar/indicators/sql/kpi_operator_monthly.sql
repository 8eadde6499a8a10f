SELECT *, total_validations / nullif(sum(total_validations) OVER (PARTITION BY month_start), 0) AS share
FROM (
    SELECT date_trunc('month', jour)::DATE AS month_start,
           transporteur_id,
           o.nom AS transporteur_nom,
           count(DISTINCT id_groupe_lignes) AS n_lines,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
    FROM fact_daily
    LEFT JOIN dim_line USING (id_groupe_lignes)
    LEFT JOIN silver_operators o ON o.id = transporteur_id
    WHERE mode_reseau = 'SURFACE' AND jour IS NOT NULL
    GROUP BY ALL
)
