SELECT date_trunc('month', d.value)::DATE AS month_start, mode_reseau,
       coalesce(sum(c.value), 0)::BIGINT AS published_validations,
       coalesce(sum(c.value) FILTER (is_repeated), 0)::BIGINT AS repeated_validations,
       repeated_validations / nullif(published_validations, 0) AS repeated_share
FROM (
    SELECT *, _ingested_at < max(_ingested_at) OVER (PARTITION BY mode_reseau, _source_file) AS is_repeated
    FROM (
        SELECT 'FER' AS mode_reseau, jour, nb_vald, _source_file, _ingested_at FROM rail_daily_raw
        UNION ALL
        SELECT 'SURFACE', jour, nb_vald, _source_file, _ingested_at FROM surface_daily_raw
    )
)
LEFT JOIN day_readings d ON d.text = jour
LEFT JOIN count_readings c ON c.text = nb_vald
GROUP BY month_start, mode_reseau
