WITH edits AS (
    SELECT *, (nom, commune, mode, zone_tarifaire, zone_arrets_id, x_lambert93, y_lambert93) AS state
    FROM reference_stop_versions
    WHERE derniere_modification IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY id, derniere_modification)
), changes AS (
    SELECT * FROM edits
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY derniere_modification)
)
SELECT id,
       derniere_modification AS valid_from,
       lead(derniere_modification) OVER (PARTITION BY id ORDER BY derniere_modification) AS valid_to,
       valid_to IS NULL AS is_current,
       nom, commune, mode, zone_tarifaire, zone_arrets_id, x_lambert93, y_lambert93
FROM changes
