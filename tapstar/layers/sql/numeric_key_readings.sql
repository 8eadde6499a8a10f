-- What each rail key that was written as a double reads as.
SELECT text,
       CASE WHEN regexp_full_match(trim(text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT)::VARCHAR END AS value
FROM (SELECT ida AS text FROM rail_daily_raw UNION SELECT ida FROM rail_hourly_raw)
