SELECT r.code_stif_trns AS transporteur_id,
       r.code_stif_res AS reseau_id,
       trim(r.code_stif_ligne, ' ') AS ligne_code_stif,
       trim(r.libelle_ligne, ' ') AS ligne_libelle,
       trim(r.id_groupofligne, ' ') AS id_ligne_jointure,
       upper(trim(r.cat_jour, ' ')) AS cat_jour,
       trim(r.trnc_horr_60, ' ') AS tranche_horaire,
       p.value AS pourcentage_validations,
       'SURFACE' AS mode_reseau,
       r._source_file,
       r._period_label
FROM surface_hourly_raw r
LEFT JOIN percent_readings p ON p.text = coalesce(r.pourc_validations, r.pourcentage_validations)
