WITH states AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY id) AS is_first FROM stop_history_scd2
)
SELECT year(jour)::INTEGER AS annee,
       held.zone_tarifaire,
       count(DISTINCT id_point) AS n_stops,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       coalesce(sum(nb_validations) FILTER (held.zone_tarifaire IS DISTINCT FROM today.zone_tarifaire), 0)::BIGINT
           AS rezoned_validations
FROM fact_daily
JOIN states held ON held.id = id_point
    AND (held.is_first OR epoch_us(held.valid_from) <= epoch_us(jour))
    AND (held.is_current OR epoch_us(jour) < epoch_us(held.valid_to))
JOIN states today ON today.id = id_point AND today.is_current
WHERE id_jointure_type = 'ARRET' AND jour IS NOT NULL
GROUP BY annee, held.zone_tarifaire
