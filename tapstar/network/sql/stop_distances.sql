-- The pairs of located reference stops that are at most 500 metres apart, each stop with itself included.
SELECT a.id AS from_id, lower(a.mode) AS from_mode, b.id AS to_id, lower(b.mode) AS to_mode,
       sqrt((a.x_lambert93 - b.x_lambert93) ** 2 + (a.y_lambert93 - b.y_lambert93) ** 2) AS metres
FROM silver_reference_stops a
JOIN silver_reference_stops b ON b.x_lambert93 BETWEEN a.x_lambert93 - 501 AND a.x_lambert93 + 501
WHERE metres <= 500
