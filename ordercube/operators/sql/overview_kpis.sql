SELECT count(*) AS total_orders,
       avg(time_taken_min) AS avg_delivery_time,
       median(time_taken_min) AS median_delivery_time,
       avg(distance_km) AS avg_distance,
       avg(courier_rating) AS avg_rating,
       avg(speed_kmph) AS avg_speed,
       sum(is_delayed) AS delayed_orders,
       100.0 * sum(is_delayed) / count(*) AS delay_pct,
       100.0 - 100.0 * sum(is_delayed) / count(*) AS on_time_pct
FROM current_orders
