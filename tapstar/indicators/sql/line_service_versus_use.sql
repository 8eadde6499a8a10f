WITH offered AS (
    SELECT groupe_lignes_id AS id_groupe_lignes, count(*) AS n_lines,
           count(*) FILTER (statut = 'ACTIVE') AS n_active_lines
    FROM silver_lines
    WHERE groupe_lignes_id IS NOT NULL
    GROUP BY ALL
), seen AS (
    SELECT *,
           EXISTS (
               FROM silver_lines
               WHERE groupe_lignes_id = id_groupe_lignes
                 AND jour BETWEEN coalesce(date_debut_activation, jour) AND coalesce(date_fin_activation, jour)
           ) AS in_service
    FROM fact_daily
    WHERE mode_reseau = 'SURFACE' AND jour IS NOT NULL
)
SELECT offered.*,
       count(DISTINCT jour) AS n_days,
       coalesce(sum(nb_validations), 0)::BIGINT AS total_validations,
       coalesce(sum(nb_validations) FILTER (NOT in_service), 0)::BIGINT AS out_of_service_validations
FROM offered LEFT JOIN seen USING (id_groupe_lignes)
GROUP BY ALL
