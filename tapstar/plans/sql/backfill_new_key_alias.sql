SELECT r._period_label,
       CASE WHEN r.id_refa_lda IS NOT NULL THEN 'ARRET'
            WHEN r.id_zdc IS NOT NULL THEN 'ZDC_A_CONFIRMER'
            WHEN r.ida IS NOT NULL THEN 'INCONNU_2025'
            WHEN r.id_lieu IS NOT NULL THEN 'INCONNU_LIEU' END AS id_jointure_type,
       trim(coalesce(r.id_refa_lda, r.id_zdc, if(r.ida IS NULL, r.id_lieu, k.value)), ' ') AS id_arret_jointure,
       count(*) AS n_rows,
       coalesce(sum(c.value), 0)::BIGINT AS total_validations,
       r._period_label IN (
           SELECT _period_label FROM rail_daily_raw WHERE id_lieu IS NOT NULL AND coalesce(id_refa_lda, id_zdc, ida) IS NULL
       ) AS period_affected
FROM rail_daily_raw r
LEFT JOIN count_readings c ON c.text = r.nb_vald
LEFT JOIN numeric_key_readings k ON k.text = r.ida
GROUP BY r._period_label, id_jointure_type, id_arret_jointure
