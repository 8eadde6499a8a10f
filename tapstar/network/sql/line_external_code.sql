SELECT id,
       nullif(trim(privatecode, ' '), '') || ':' || nullif(nom_court, '') AS external_code,
       nullif(count(external_code) OVER (PARTITION BY external_code), 0) AS n_lines_with_code
FROM line_versions
WHERE preference = 1
