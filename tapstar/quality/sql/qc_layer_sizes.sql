-- Over raw tables alone, no other layer is stored.
SELECT dataset, n AS raw_rows, NULL::BIGINT AS clean_rows, NULL::BIGINT AS fact_rows, false AS is_consistent
FROM (VALUES
    ('NB_FER', (SELECT count(*) FROM rail_daily_raw)),
    ('NB_SURFACE', (SELECT count(*) FROM surface_daily_raw)),
    ('PROFIL_FER', (SELECT count(*) FROM rail_hourly_raw)),
    ('PROFIL_SURFACE', (SELECT count(*) FROM surface_hourly_raw))
) AS sizes(dataset, n)
