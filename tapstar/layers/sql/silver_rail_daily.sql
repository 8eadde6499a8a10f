SELECT d.value AS jour,
       r.code_stif_trns AS transporteur_id,
       r.code_stif_res AS reseau_id,
       trim(r.code_stif_arret, ' ') AS arret_code_stif,
       trim(r.libelle_arret, ' ') AS arret_libelle,
       trim(coalesce(r.id_refa_lda, r.id_zdc, k.value), ' ') AS id_arret_jointure,
       CASE WHEN r.id_refa_lda IS NOT NULL THEN 'ARRET'
            WHEN r.id_zdc IS NOT NULL THEN 'ZDC_A_CONFIRMER'
            WHEN r.ida IS NOT NULL THEN 'INCONNU_2025' END AS id_jointure_type,
       regexp_replace(upper(trim(r.categorie_titre, ' ')), '^AUTRES TITRES$', 'AUTRE TITRE') AS categorie_titre,
       c.value AS nb_validations,
       c.masked AS is_truncated,
       'FER' AS mode_reseau,
       r._source_file,
       r._period_label
FROM rail_daily_raw r
LEFT JOIN day_readings d ON d.text = r.jour
LEFT JOIN count_readings c ON c.text = r.nb_vald
LEFT JOIN numeric_key_readings k ON k.text = r.ida
