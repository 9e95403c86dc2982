WITH c AS (
    SELECT drop_lat, drop_lon, time_taken_min, is_delayed,
           CASE WHEN fmod(drop_lat, 0.05) < 0 THEN fmod(drop_lat, 0.05) + 0.05 ELSE fmod(drop_lat, 0.05) END AS r_lat,
           CASE WHEN fmod(drop_lon, 0.05) < 0 THEN fmod(drop_lon, 0.05) + 0.05 ELSE fmod(drop_lon, 0.05) END AS r_lon
    FROM current_orders
    WHERE drop_lat IS NOT NULL AND drop_lon IS NOT NULL AND time_taken_min IS NOT NULL
), g AS (
    SELECT round(round((drop_lat - r_lat) / 0.05) * 0.05, 3) AS cell_lat,
           round(round((drop_lon - r_lon) / 0.05) * 0.05, 3) AS cell_lon,
           time_taken_min, is_delayed FROM c
)
SELECT cell_lat, cell_lon, count(*) AS orders, avg(time_taken_min) AS avg_time,
       100.0 * avg(is_delayed) AS delay_pct,
       CASE WHEN avg(is_delayed) < 0.35 THEN 'green' WHEN avg(is_delayed) < 0.6 THEN 'yellow' ELSE 'red' END AS color
FROM g GROUP BY 1, 2 ORDER BY orders DESC, cell_lat, cell_lon LIMIT 30
