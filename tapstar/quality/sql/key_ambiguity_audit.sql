SELECT *, total_validations / nullif(sum(total_validations) OVER (PARTITION BY id_jointure_type), 0) AS share
FROM (
    SELECT id_jointure_type,
           CASE WHEN s.id = z.id THEN 'BOTH'
                WHEN s.id IS NOT NULL THEN 'STOP_ONLY'
                WHEN z.id IS NOT NULL THEN 'ZONE_ONLY'
                ELSE 'NEITHER' END AS found_as,
           count(DISTINCT id_point) AS n_keys,
           count(*) AS n_rows,
           coalesce(sum(nb_validations), 0)::BIGINT AS total_validations
    FROM fact_daily
    LEFT JOIN silver_reference_stops s ON s.id = id_point
    LEFT JOIN silver_interchange_zones z ON z.id = id_point
    WHERE id_point IS NOT NULL
    GROUP BY ALL
)
