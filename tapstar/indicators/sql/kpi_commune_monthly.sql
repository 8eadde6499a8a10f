SELECT code_insee_commune,
       date_trunc('month', jour)::DATE AS month_start,
       min(commune) AS commune,
       count(DISTINCT (id, granularite)) AS n_places,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       coalesce(sum(nb_validations) FILTER (isodow(jour) >= 6), 0)::BIGINT AS weekend_validations
FROM placed_rail_rows
WHERE jour IS NOT NULL
GROUP BY ALL
