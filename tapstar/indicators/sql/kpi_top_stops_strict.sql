SELECT id, granularite, nom, commune, coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
FROM placed_rail_rows
GROUP BY ALL
