SELECT annee, transporteur_id, (row_number() OVER busiest)::INTEGER AS position, * EXCLUDE (annee, transporteur_id)
FROM (
    SELECT year(jour)::INTEGER AS annee, transporteur_id, id_groupe_lignes, nom, mode,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
           count(DISTINCT jour) AS n_days
    FROM fact_daily JOIN dim_line USING (id_groupe_lignes)
    WHERE jour IS NOT NULL AND transporteur_id IS NOT NULL
    GROUP BY ALL
)
WINDOW busiest AS (PARTITION BY annee, transporteur_id ORDER BY total_validations DESC, id_groupe_lignes)
QUALIFY position <= 5
