SELECT count(*) AS count, avg(time_taken_min) AS avg_time, avg(distance_km) AS avg_distance,
       avg(speed_kmph) AS avg_speed, avg(courier_rating) AS avg_rating,
       100.0 * avg(is_delayed) AS delay_rate, 100.0 - 100.0 * avg(is_delayed) AS on_time_rate
FROM current_orders
