SELECT order_code, time_taken_min,
       CASE WHEN time_taken_min > -1 AND time_taken_min <= 30 THEN 'On Target'
            WHEN time_taken_min > 30 AND time_taken_min <= 40 THEN 'At Risk'
            WHEN time_taken_min > 40 AND time_taken_min <= 999 THEN 'SLA Breached' END AS sla_band
FROM current_orders
