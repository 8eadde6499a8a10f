SELECT point_type, point_id,
       jour + 1 AS gap_start,
       lead(jour) OVER (PARTITION BY point_type, point_id ORDER BY jour) - 1 AS gap_end,
       (gap_end - jour)::INTEGER AS n_days
FROM kpi_daily_totals
QUALIFY n_days > 0
