WITH loads AS (
    SELECT _ingested_at, row_number() OVER w AS number, lead(_ingested_at) OVER w AS next_load
    FROM (SELECT DISTINCT _ingested_at FROM transit_lines)
    WINDOW w AS (ORDER BY _ingested_at)
), chosen AS (
    SELECT * FROM line_versions QUALIFY preference = min(preference) OVER (PARTITION BY id, _ingested_at)
), runs AS (
    SELECT *,
           number - row_number() OVER (PARTITION BY id, nom, transporteur_id, groupe_lignes_id, statut ORDER BY number)
               AS run
    FROM chosen JOIN loads USING (_ingested_at)
)
SELECT id,
       min(_ingested_at) AS valid_from,
       CASE WHEN count(next_load) = count(*) THEN max(next_load) END AS valid_to,
       valid_to IS NULL AS is_current,
       nom, transporteur_id, groupe_lignes_id, statut
FROM runs
GROUP BY id, nom, transporteur_id, groupe_lignes_id, statut, run
