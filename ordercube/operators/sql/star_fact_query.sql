SELECT city, weather, count(*) AS orders, avg(time_taken_min) AS avg_time, avg(is_delayed) AS delay_rate
FROM current_orders GROUP BY city, weather
