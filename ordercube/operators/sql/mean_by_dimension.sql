WITH s AS (
    SELECT 'traffic' AS series, traffic AS label, time_taken_min FROM current_orders
    UNION ALL SELECT 'weather', weather, time_taken_min FROM current_orders
    UNION ALL SELECT 'vehicle', vehicle_type, time_taken_min FROM current_orders
    UNION ALL SELECT 'city', city, time_taken_min FROM current_orders
)
SELECT series, label, avg(time_taken_min) AS avg_time, count(time_taken_min) AS timed_orders
FROM s WHERE label IS NOT NULL GROUP BY 1, 2
