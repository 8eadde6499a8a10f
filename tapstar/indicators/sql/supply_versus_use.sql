WITH offered AS (
    SELECT code_insee_commune, count(*) AS n_stops, count(*) FILTER (lower(mode) IN ('rail', 'metro')) AS n_rail_stops
    FROM silver_reference_stops
    WHERE code_insee_commune IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT code_insee_commune, sum(nb_validations) AS validations, count(DISTINCT jour) AS days
    FROM placed_rail_rows
    WHERE jour IS NOT NULL
    GROUP BY ALL
), communes AS (
    SELECT offered.*,
           coalesce(validations, 0)::BIGINT AS total_validations,
           coalesce(days, 0) AS n_days,
           total_validations / nullif(n_days * n_rail_stops, 0) AS daily_per_rail_stop
    FROM offered LEFT JOIN seen USING (code_insee_commune)
)
SELECT *, daily_per_rail_stop / nullif(median(daily_per_rail_stop) OVER (), 0) AS use_index
FROM communes
