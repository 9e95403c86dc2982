SELECT city, traffic, weather, CAST(grouping(city, traffic, weather) AS INTEGER) AS grouping_id,
       count(*) AS orders, avg(time_taken_min) AS avg_time, avg(is_delayed) AS delay_rate
FROM current_orders GROUP BY CUBE (city, traffic, weather)
