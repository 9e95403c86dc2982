SELECT city, count(time_taken_min) AS orders, avg(time_taken_min) AS avg_time,
       100.0 * avg(is_delayed) AS delay_pct, avg(distance_km) AS avg_distance,
       avg(courier_rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY 100.0 * avg(is_delayed) DESC, city) AS INTEGER) AS rank
FROM current_orders WHERE city IS NOT NULL GROUP BY city
