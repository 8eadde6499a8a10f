SELECT annee, mode_reseau, categorie_titre,
       coalesce(categorie_titre IN (FROM documented_fares), false) AS documented,
       total_validations,
       total_validations / nullif(sum(total_validations) OVER (PARTITION BY annee, mode_reseau), 0) AS share,
       masked_row_share
FROM (
    SELECT year(jour)::INTEGER AS annee, mode_reseau, categorie_titre,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
           avg(if(is_truncated, 1, 0)) AS masked_row_share
    FROM fact_daily
    WHERE jour IS NOT NULL
    GROUP BY ALL
)
