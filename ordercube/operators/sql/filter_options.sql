WITH v AS (
    SELECT DISTINCT 'cities' AS dimension, city AS value FROM current_orders WHERE city IS NOT NULL
    UNION SELECT DISTINCT 'weather', weather FROM current_orders WHERE weather IS NOT NULL
    UNION SELECT DISTINCT 'traffic', traffic FROM current_orders WHERE traffic IS NOT NULL
    UNION SELECT DISTINCT 'vehicles', vehicle_type FROM current_orders WHERE vehicle_type IS NOT NULL
    UNION SELECT DISTINCT 'order_types', order_type FROM current_orders WHERE order_type IS NOT NULL
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS position
FROM v
