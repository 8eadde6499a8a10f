-- What each text in a percent column reads as.
SELECT text,
       CASE WHEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(numeral AS DOUBLE))
            THEN TRY_CAST(numeral AS DOUBLE) END AS value
FROM (
    SELECT text, replace(trim(text, ' '), ',', '.') AS numeral
    FROM (
        SELECT coalesce(pourc_validations, pourcentage_validations) AS text FROM rail_hourly_raw
        UNION
        SELECT coalesce(pourc_validations, pourcentage_validations) FROM surface_hourly_raw
    )
)
