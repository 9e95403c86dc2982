SELECT * FROM (
    SELECT CAST(order_ts AS DATE) AS order_day, count(*) AS orders
    FROM current_orders WHERE order_ts IS NOT NULL
    GROUP BY 1 ORDER BY 1 DESC LIMIT 60
) ORDER BY order_day
