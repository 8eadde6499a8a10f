SELECT table_name, column_name, raw_value, count(*) AS n_rows, count(DISTINCT _source_file) AS n_files
FROM (
    SELECT table_name, _source_file, 'jour' AS column_name, jour AS raw_value
    FROM all_raw_ridership JOIN day_readings ON text = jour
    WHERE value IS NULL
    UNION ALL
    SELECT table_name, _source_file, 'nb_vald', nb_vald
    FROM all_raw_ridership JOIN count_readings ON text = nb_vald
    WHERE value IS NULL AND NOT masked
    UNION ALL
    SELECT table_name, _source_file, 'ida', ida
    FROM all_raw_ridership JOIN numeric_key_readings ON text = ida
    WHERE coalesce(id_refa_lda, lda, id_zdc, value) IS NULL
    UNION ALL
    SELECT table_name, _source_file, if(pourc_validations IS NULL, 'pourcentage_validations', 'pourc_validations'), text
    FROM all_raw_ridership JOIN percent_readings ON text = coalesce(pourc_validations, pourcentage_validations)
    WHERE value IS NULL
)
GROUP BY ALL
