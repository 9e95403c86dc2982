WITH long AS (
    SELECT dimension, label, time_taken_min, is_delayed, distance_km FROM (
        SELECT time_taken_min, is_delayed, distance_km,
               weather, traffic, vehicle_type, order_type, city, festival, delay_band,
               CAST(hour AS VARCHAR) AS hour, weekday
        FROM current_orders
    ) UNPIVOT INCLUDE NULLS (label FOR dimension IN
        (weather, traffic, vehicle_type, order_type, city, festival, delay_band, hour, weekday))
)
SELECT dimension, label, count(*) AS orders, count(time_taken_min) AS timed_orders,
       coalesce(sum(time_taken_min), 0) AS time_sum, sum(is_delayed) AS delayed,
       coalesce(sum(distance_km), 0) AS distance_sum, count(distance_km) AS distanced_orders
FROM long GROUP BY dimension, label
