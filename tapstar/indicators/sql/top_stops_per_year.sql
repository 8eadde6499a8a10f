SELECT annee,
       (row_number() OVER (PARTITION BY annee ORDER BY total_validations DESC, id, granularite))::INTEGER AS position,
       * EXCLUDE (annee)
FROM (
    SELECT year(jour)::INTEGER AS annee, id, granularite, nom, commune,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
    FROM placed_rail_rows
    WHERE jour IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 20
