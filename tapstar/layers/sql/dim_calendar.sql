SELECT jour,
       year(jour)::INTEGER AS annee,
       month(jour)::INTEGER AS mois,
       (dayofweek(jour) + 1)::INTEGER AS jour_semaine,
       dayname(jour) AS nom_jour_semaine,
       isodow(jour) >= 6 AS est_weekend
FROM (
    SELECT unnest(generate_series(DATE '2015-01-01', run_date + 365, INTERVAL 1 DAY))::DATE AS jour
    FROM (SELECT make_timestamp(epoch_us(max(_ingested_at)))::DATE AS run_date FROM reference_stops)
)
