-- What each text in a day column reads as.
SELECT text,
       TRY_CAST(CASE
           WHEN text LIKE '%/0000' OR text LIKE '0000-%' THEN NULL
           WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN text[7:10] || '-' || text[4:5] || '-' || text[1:2]
           WHEN regexp_full_match(text, '\d\d/\d\d/\d\d') THEN '20' || text[7:8] || '-' || text[4:5] || '-' || text[1:2]
           WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN text
       END AS DATE) AS value
FROM (SELECT jour AS text FROM rail_daily_raw UNION SELECT jour FROM surface_daily_raw)
