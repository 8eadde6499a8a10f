SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY table_name, _period_label) AS share
FROM (
    SELECT table_name, _period_label, key_alias, count(*) AS n_rows,
           count(*) FILTER (key_alias = 'NONE' OR (key_alias = 'ida' AND k.value IS NULL)) AS n_null_keys
    FROM (
        SELECT *,
               CASE WHEN id_refa_lda IS NOT NULL THEN 'id_refa_lda'
                    WHEN lda IS NOT NULL THEN 'lda'
                    WHEN id_zdc IS NOT NULL THEN 'id_zdc'
                    WHEN ida IS NOT NULL THEN 'ida'
                    WHEN id_groupoflines IS NOT NULL THEN 'id_groupoflines'
                    WHEN id_groupofligne IS NOT NULL THEN 'id_groupofligne'
                    ELSE 'NONE' END AS key_alias
        FROM all_raw_ridership
    )
    LEFT JOIN numeric_key_readings k ON k.text = ida
    GROUP BY ALL
)
