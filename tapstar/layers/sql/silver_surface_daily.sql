SELECT d.value AS jour,
       r.code_stif_trns AS transporteur_id,
       r.code_stif_res AS reseau_id,
       trim(r.code_stif_ligne, ' ') AS ligne_code_stif,
       trim(r.libelle_ligne, ' ') AS ligne_libelle,
       trim(r.id_groupoflines, ' ') AS id_ligne_jointure,
       regexp_replace(upper(trim(r.categorie_titre, ' ')), '^AUTRES TITRES$', 'AUTRE TITRE') AS categorie_titre,
       c.value AS nb_validations,
       c.masked AS is_truncated,
       'SURFACE' AS mode_reseau,
       r._source_file,
       r._period_label
FROM surface_daily_raw r
LEFT JOIN day_readings d ON d.text = r.jour
LEFT JOIN count_readings c ON c.text = r.nb_vald
