WITH cells AS (
    SELECT year(jour)::INTEGER AS annee,
           floor(x_lambert93 / 1000)::BIGINT AS cell_x,
           floor(y_lambert93 / 1000)::BIGINT AS cell_y,
           count(DISTINCT (id, granularite)) AS n_places,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
    FROM placed_rail_rows
    WHERE jour IS NOT NULL AND x_lambert93 IS NOT NULL AND y_lambert93 IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, sum(around.total_validations)::BIGINT AS neighbourhood_validations
FROM cells own
JOIN cells around
    ON around.annee = own.annee AND abs(around.cell_x - own.cell_x) <= 1 AND abs(around.cell_y - own.cell_y) <= 1
GROUP BY ALL
