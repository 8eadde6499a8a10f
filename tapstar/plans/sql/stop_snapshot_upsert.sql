WITH target AS (
    SELECT * EXCLUDE (_ingested_at, preference)
    FROM reference_stop_versions
    WHERE _ingested_at < (SELECT max(_ingested_at) FROM reference_stops)
    QUALIFY preference = min(preference) OVER (PARTITION BY id)
)
SELECT *,
       CASE WHEN id NOT IN (SELECT id FROM target) THEN 'INSERTED'
            WHEN id IN (SELECT id FROM (FROM silver_reference_stops EXCEPT FROM target)) THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS action
FROM silver_reference_stops
