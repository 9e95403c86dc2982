WITH d(kind, name, position) AS (VALUES
    ('dimension', 'year', 1), ('dimension', 'month', 2), ('dimension', 'day', 3), ('dimension', 'hour', 4),
    ('dimension', 'city', 5), ('dimension', 'vehicle_type', 6), ('dimension', 'traffic', 7),
    ('dimension', 'weather', 8), ('dimension', 'order_type', 9), ('dimension', 'festival', 10),
    ('dimension', 'weekday', 11),
    ('metric', 'avg_time', 1), ('metric', 'count', 2), ('metric', 'avg_distance', 3),
    ('metric', 'delay_rate', 4), ('metric', 'avg_rating', 5),
    ('level', 'year', 1), ('level', 'month', 2), ('level', 'day', 3), ('level', 'hour', 4)),
c AS (
    SELECT 'year' AS name, count(DISTINCT year) AS n FROM current_orders
    UNION ALL SELECT 'month', count(DISTINCT month) FROM current_orders
    UNION ALL SELECT 'day', count(DISTINCT day) FROM current_orders
    UNION ALL SELECT 'hour', count(DISTINCT hour) FROM current_orders
    UNION ALL SELECT 'city', count(DISTINCT city) FROM current_orders
    UNION ALL SELECT 'vehicle_type', count(DISTINCT vehicle_type) FROM current_orders
    UNION ALL SELECT 'traffic', count(DISTINCT traffic) FROM current_orders
    UNION ALL SELECT 'weather', count(DISTINCT weather) FROM current_orders
    UNION ALL SELECT 'order_type', count(DISTINCT order_type) FROM current_orders
    UNION ALL SELECT 'festival', count(DISTINCT festival) FROM current_orders
    UNION ALL SELECT 'weekday', count(DISTINCT weekday) FROM current_orders)
SELECT d.kind, d.name, CAST(d.position AS INTEGER) AS position,
       CASE WHEN d.kind = 'dimension' THEN c.n END AS distinct_values
FROM d LEFT JOIN c ON c.name = d.name AND d.kind = 'dimension'
