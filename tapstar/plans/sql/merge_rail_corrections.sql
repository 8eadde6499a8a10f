SELECT * EXCLUDE (_ingested_at), count(*) OVER grain AS n_rows
FROM (
    SELECT d.value AS jour,
           r.code_stif_trns AS transporteur_id,
           r.code_stif_res AS reseau_id,
           trim(r.code_stif_arret, ' ') AS arret_code_stif,
           regexp_replace(upper(trim(r.categorie_titre, ' ')), '^AUTRES TITRES$', 'AUTRE TITRE') AS categorie_titre,
           c.value AS nb_validations,
           c.masked AS is_truncated,
           r._source_file,
           r._ingested_at
    FROM rail_daily_raw r
    LEFT JOIN day_readings d ON d.text = r.jour
    LEFT JOIN count_readings c ON c.text = r.nb_vald
)
WHERE COLUMNS(['jour', 'transporteur_id', 'reseau_id', 'arret_code_stif', 'categorie_titre']) IS NOT NULL
WINDOW grain AS (PARTITION BY jour, transporteur_id, reseau_id, arret_code_stif, categorie_titre)
QUALIFY row_number() OVER (
    grain ORDER BY _ingested_at DESC, _source_file DESC, nb_validations DESC, is_truncated DESC
) = 1
