WITH s AS (
    SELECT 'traffic' AS series, traffic AS label, is_delayed FROM current_orders
    UNION ALL SELECT 'weather', weather, is_delayed FROM current_orders
    UNION ALL SELECT 'vehicle', vehicle_type, is_delayed FROM current_orders
    UNION ALL SELECT 'city', city, is_delayed FROM current_orders
), c AS (SELECT series, label, 100.0 * avg(is_delayed) AS delay_pct, count(*) AS orders
         FROM s WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
    SELECT series, label, delay_pct, orders,
           CAST(row_number() OVER (PARTITION BY series ORDER BY delay_pct DESC, label) AS INTEGER) AS rank
    FROM c) WHERE rank <= 12
