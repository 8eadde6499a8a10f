-- What each text in a count column reads as.
SELECT text,
       contains(lower(compact), 'moinsde5') AS masked,
       CASE WHEN regexp_full_match(compact, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(trunc(TRY_CAST(compact AS DOUBLE)) AS BIGINT) END AS value
FROM (
    SELECT text, regexp_replace(text, '[ \t\n\v\f\r\x{00A0}\x{202F}]', '', 'g') AS compact
    FROM (SELECT nb_vald AS text FROM rail_daily_raw UNION SELECT nb_vald FROM surface_daily_raw)
)
