SELECT from_id AS stop_id,
       first(to_id ORDER BY metres, to_id) FILTER (to_mode IN ('rail', 'metro')) AS rail_stop_id,
       min(metres) FILTER (to_mode IN ('rail', 'metro')) AS distance_m,
       count(*) FILTER (to_mode IN ('rail', 'metro')) AS n_within
FROM stop_distances
WHERE from_mode IN ('bus', 'tram')
GROUP BY from_id
