WITH unknown_labels AS (
    SELECT arret_libelle, count(*) AS n_rows,
           regexp_replace(upper(strip_accents(arret_libelle)), '[^A-Z0-9]', '', 'g') AS text
    FROM silver_rail_daily ANTI JOIN dim_stop_or_zone ON id = id_arret_jointure
    WHERE arret_libelle IS NOT NULL
    GROUP BY arret_libelle
), zone_names AS (
    SELECT id, regexp_replace(upper(strip_accents(nom)), '[^A-Z0-9]', '', 'g') AS name FROM silver_interchange_zones
), closest AS (
    SELECT arret_libelle, id, levenshtein(text, name)::INTEGER AS distance
    FROM unknown_labels JOIN zone_names ON abs(length(text) - length(name)) <= 2
    WHERE text <> '' AND name <> '' AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY arret_libelle)
)
SELECT arret_libelle, n_rows, min(id) AS zone_id, distance, count(id) AS n_best
FROM unknown_labels LEFT JOIN closest USING (arret_libelle)
GROUP BY ALL
