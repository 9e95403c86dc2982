WITH s AS (
    SELECT 'traffic' AS series, traffic AS label, time_taken_min FROM current_orders
    UNION ALL SELECT 'weather', weather, time_taken_min FROM current_orders
    UNION ALL SELECT 'vehicle', vehicle_type, time_taken_min FROM current_orders
    UNION ALL SELECT 'city', city, time_taken_min FROM current_orders
), m AS (SELECT series, label, avg(time_taken_min) AS avg_time FROM s
         WHERE label IS NOT NULL GROUP BY 1, 2 HAVING avg(time_taken_min) IS NOT NULL),
h AS (SELECT hour, avg(time_taken_min) AS avg_time FROM current_orders
      WHERE hour IS NOT NULL GROUP BY hour HAVING avg(time_taken_min) IS NOT NULL)
SELECT series AS dimension, 'best' AS kind, label, avg_time FROM (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY avg_time, label) AS r FROM m) WHERE r = 1
UNION ALL
SELECT series, 'worst', label, avg_time FROM (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY avg_time DESC, label) AS r FROM m) WHERE r = 1
UNION ALL
SELECT 'hour', 'peak_hour', CAST(hour AS VARCHAR) || ':00', avg_time FROM (
    SELECT *, row_number() OVER (ORDER BY avg_time DESC, hour) AS r FROM h) WHERE r = 1
