SELECT id, nom, commune, code_insee_commune, mode, zone_tarifaire, x_lambert93, y_lambert93, 'ARRET' AS granularite
FROM silver_reference_stops
UNION ALL
SELECT id, nom, commune, code_insee_commune, mode_dominant, NULL, x_lambert93_centroide, y_lambert93_centroide,
       'ZDC_A_CONFIRMER'
FROM silver_interchange_zones
