SELECT CAST(order_ts AS DATE) AS order_day,
       CASE WHEN time_taken_min > -1 AND time_taken_min <= 30 THEN 'On Target'
            WHEN time_taken_min > 30 AND time_taken_min <= 40 THEN 'At Risk'
            WHEN time_taken_min > 40 AND time_taken_min <= 999 THEN 'SLA Breached'
            ELSE 'No Band' END AS band,
       count(*) AS orders
FROM current_orders WHERE order_ts IS NOT NULL GROUP BY 1, 2
