WITH s AS (
    SELECT 'weather' AS series, coalesce(weather, 'Unknown') AS label FROM current_orders
    UNION ALL SELECT 'traffic', coalesce(traffic, 'Unknown') FROM current_orders
    UNION ALL SELECT 'vehicle', coalesce(vehicle_type, 'Unknown') FROM current_orders
    UNION ALL SELECT 'city', coalesce(city, 'Unknown') FROM current_orders
), c AS (SELECT series, label, count(*) AS orders FROM s GROUP BY 1, 2)
SELECT * FROM (
    SELECT series, label, orders,
           CAST(row_number() OVER (PARTITION BY series ORDER BY orders DESC, label) AS INTEGER) AS rank
    FROM c) WHERE rank <= 12
