SELECT mode_reseau, _source_file, _period_label,
       count(*) AS n_rows,
       count(*) FILTER (own_period < _period_label) AS n_before,
       count(*) FILTER (own_period > _period_label) AS n_after,
       count(*) - count(jour) AS n_undated,
       min(jour) AS first_day,
       max(jour) AS last_day
FROM (
    SELECT *,
           strftime(jour, '%Y') || if(_period_label[5] = 'T', 'T' || quarter(jour), if(month(jour) <= 6, 'S1', 'S2'))
               AS own_period
    FROM (FROM silver_rail_daily UNION ALL BY NAME FROM silver_surface_daily)
    WHERE regexp_full_match(_period_label, '\d{4}(S[12]|T[1-4])')
)
GROUP BY ALL
