SELECT table_name, _period_label, column_name, count(*) AS n_filled,
       count(*) FILTER (keyless) AS n_filled_without_key, count(DISTINCT value) AS n_distinct
FROM (
    SELECT 'rail_daily_raw' AS table_name, *
    FROM (
        SELECT NULL::VARCHAR AS nothing, coalesce(id_refa_lda, id_zdc, k.value) IS NULL AS keyless,
               r.* EXCLUDE (code_stif_trns, code_stif_res, code_stif_arret, libelle_arret, jour, categorie_titre, nb_vald,
                           id_refa_lda, id_zdc, ida, _source_file, _ingested_at)
        FROM rail_daily_raw r LEFT JOIN numeric_key_readings k ON k.text = r.ida
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (keyless, _period_label))))
    UNION ALL
    SELECT 'surface_daily_raw' AS table_name, *
    FROM (
        SELECT NULL::VARCHAR AS nothing, id_groupoflines IS NULL AS keyless,
               r.* EXCLUDE (code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, jour, categorie_titre, nb_vald,
                           id_groupoflines, _source_file, _ingested_at)
        FROM surface_daily_raw r
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (keyless, _period_label))))
    UNION ALL
    SELECT 'rail_hourly_raw' AS table_name, *
    FROM (
        SELECT NULL::VARCHAR AS nothing, coalesce(id_refa_lda, lda, id_zdc, k.value) IS NULL AS keyless,
               r.* EXCLUDE (code_stif_trns, code_stif_res, code_stif_arret, libelle_arret, cat_jour, trnc_horr_60,
                           pourc_validations, pourcentage_validations, id_refa_lda, lda, id_zdc,
                           ida, _source_file, _ingested_at)
        FROM rail_hourly_raw r LEFT JOIN numeric_key_readings k ON k.text = r.ida
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (keyless, _period_label))))
    UNION ALL
    SELECT 'surface_hourly_raw' AS table_name, *
    FROM (
        SELECT NULL::VARCHAR AS nothing, id_groupofligne IS NULL AS keyless,
               r.* EXCLUDE (code_stif_trns, code_stif_res, code_stif_ligne, libelle_ligne, cat_jour, trnc_horr_60,
                           pourc_validations, pourcentage_validations, id_groupofligne,
                           _source_file, _ingested_at)
        FROM surface_hourly_raw r
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (keyless, _period_label))))
)
GROUP BY ALL
