SELECT hour, CAST(hour AS VARCHAR) || ':00' AS label, avg(time_taken_min) AS avg_time, count(*) AS orders
FROM current_orders WHERE hour IS NOT NULL GROUP BY hour ORDER BY hour
