SELECT point_type, point_id, cat_jour,
       min(tranche_horaire) FILTER (peak_percent - mean_percent <= 1e-9) AS peak_slot,
       peak_percent,
       count(*) AS n_slots
FROM (
    SELECT *, max(mean_percent) OVER (PARTITION BY point_type, point_id, cat_jour) AS peak_percent
    FROM slot_percents
    WHERE tranche_horaire <> 'ND'
)
GROUP BY point_type, point_id, cat_jour, peak_percent
