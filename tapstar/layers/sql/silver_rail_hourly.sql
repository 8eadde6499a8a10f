SELECT r.code_stif_trns AS transporteur_id,
       r.code_stif_res AS reseau_id,
       trim(r.code_stif_arret, ' ') AS arret_code_stif,
       trim(r.libelle_arret, ' ') AS arret_libelle,
       trim(coalesce(r.id_refa_lda, r.lda, r.id_zdc, k.value), ' ') AS id_arret_jointure,
       CASE WHEN coalesce(r.id_refa_lda, r.lda) IS NOT NULL THEN 'ARRET'
            WHEN r.id_zdc IS NOT NULL THEN 'ZDC_A_CONFIRMER'
            WHEN r.ida IS NOT NULL THEN 'INCONNU_2025' END AS id_jointure_type,
       upper(trim(r.cat_jour, ' ')) AS cat_jour,
       trim(r.trnc_horr_60, ' ') AS tranche_horaire,
       p.value AS pourcentage_validations,
       'FER' AS mode_reseau,
       r._source_file,
       r._period_label
FROM rail_hourly_raw r
LEFT JOIN percent_readings p ON p.text = coalesce(r.pourc_validations, r.pourcentage_validations)
LEFT JOIN numeric_key_readings k ON k.text = r.ida
