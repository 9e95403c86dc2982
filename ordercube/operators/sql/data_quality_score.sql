-- Weighted quality score of the raw value columns as stored.
WITH base AS (
    SELECT count(*) AS n, count(*) - count(order_code) + count(*) - count(courier_code) + count(*) - count(courier_age) + count(*) - count(courier_rating) + count(*) - count(rest_lat) + count(*) - count(rest_lon) + count(*) - count(drop_lat) + count(*) - count(drop_lon) + count(*) - count(order_date) + count(*) - count(time_ordered) + count(*) - count(time_picked) + count(*) - count(weather) + count(*) - count(traffic) + count(*) - count(vehicle_condition) + count(*) - count(order_type) + count(*) - count(vehicle_type) + count(*) - count(multiple_deliveries) + count(*) - count(festival) + count(*) - count(city) + count(*) - count(time_taken_min) + count(*) - count(distance_km) + count(*) - count(speed_label) AS null_cells FROM delivery_orders
), dist AS (
    SELECT count(*) AS d FROM (SELECT DISTINCT order_code, courier_code, courier_age, courier_rating, rest_lat, rest_lon, drop_lat, drop_lon, order_date, time_ordered, time_picked, weather, traffic, vehicle_condition, order_type, vehicle_type, multiple_deliveries, festival, city, time_taken_min, distance_km, speed_label FROM delivery_orders)
), per AS (
    SELECT 'order_code' AS c, count({tnum:order_code}) AS parsed, count(*) FILTER (WHERE {tnum:order_code} > 0 AND {tnum:order_code} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'courier_code' AS c, count({tnum:courier_code}) AS parsed, count(*) FILTER (WHERE {tnum:courier_code} > 0 AND {tnum:courier_code} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'courier_age' AS c, count({tnum:courier_age}) AS parsed, count(*) FILTER (WHERE {tnum:courier_age} > 0 AND {tnum:courier_age} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'courier_rating' AS c, count({tnum:courier_rating}) AS parsed, count(*) FILTER (WHERE {tnum:courier_rating} > 0 AND {tnum:courier_rating} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'rest_lat' AS c, count({tnum:rest_lat}) AS parsed, count(*) FILTER (WHERE {tnum:rest_lat} > 0 AND {tnum:rest_lat} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'rest_lon' AS c, count({tnum:rest_lon}) AS parsed, count(*) FILTER (WHERE {tnum:rest_lon} > 0 AND {tnum:rest_lon} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'drop_lat' AS c, count({tnum:drop_lat}) AS parsed, count(*) FILTER (WHERE {tnum:drop_lat} > 0 AND {tnum:drop_lat} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'drop_lon' AS c, count({tnum:drop_lon}) AS parsed, count(*) FILTER (WHERE {tnum:drop_lon} > 0 AND {tnum:drop_lon} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'order_date' AS c, count({tnum:order_date}) AS parsed, count(*) FILTER (WHERE {tnum:order_date} > 0 AND {tnum:order_date} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'time_ordered' AS c, count({tnum:time_ordered}) AS parsed, count(*) FILTER (WHERE {tnum:time_ordered} > 0 AND {tnum:time_ordered} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'time_picked' AS c, count({tnum:time_picked}) AS parsed, count(*) FILTER (WHERE {tnum:time_picked} > 0 AND {tnum:time_picked} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'weather' AS c, count({tnum:weather}) AS parsed, count(*) FILTER (WHERE {tnum:weather} > 0 AND {tnum:weather} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'traffic' AS c, count({tnum:traffic}) AS parsed, count(*) FILTER (WHERE {tnum:traffic} > 0 AND {tnum:traffic} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'vehicle_condition' AS c, count({tnum:vehicle_condition}) AS parsed, count(*) FILTER (WHERE {tnum:vehicle_condition} > 0 AND {tnum:vehicle_condition} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'order_type' AS c, count({tnum:order_type}) AS parsed, count(*) FILTER (WHERE {tnum:order_type} > 0 AND {tnum:order_type} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'vehicle_type' AS c, count({tnum:vehicle_type}) AS parsed, count(*) FILTER (WHERE {tnum:vehicle_type} > 0 AND {tnum:vehicle_type} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'multiple_deliveries' AS c, count({tnum:multiple_deliveries}) AS parsed, count(*) FILTER (WHERE {tnum:multiple_deliveries} > 0 AND {tnum:multiple_deliveries} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'festival' AS c, count({tnum:festival}) AS parsed, count(*) FILTER (WHERE {tnum:festival} > 0 AND {tnum:festival} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'city' AS c, count({tnum:city}) AS parsed, count(*) FILTER (WHERE {tnum:city} > 0 AND {tnum:city} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'time_taken_min' AS c, count({tnum:time_taken_min}) AS parsed, count(*) FILTER (WHERE {tnum:time_taken_min} > 0 AND {tnum:time_taken_min} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'distance_km' AS c, count({tnum:distance_km}) AS parsed, count(*) FILTER (WHERE {tnum:distance_km} > 0 AND {tnum:distance_km} < 1000) AS ok FROM delivery_orders
    UNION ALL SELECT 'speed_label' AS c, count({tnum:speed_label}) AS parsed, count(*) FILTER (WHERE {tnum:speed_label} > 0 AND {tnum:speed_label} < 1000) AS ok FROM delivery_orders
), v AS (
    SELECT sum(parsed) FILTER (WHERE parsed > 0.3 * (SELECT n FROM base)) AS checks,
           sum(ok) FILTER (WHERE parsed > 0.3 * (SELECT n FROM base)) AS ok FROM per
), s AS (
    SELECT 100.0 * (1 - null_cells / (22.0 * n)) AS completeness,
           100.0 * (1 - (n - d) / n) AS uniqueness,
           CASE WHEN coalesce(checks, 0) > 0 THEN 100.0 * ok / checks ELSE 100.0 END AS validity,
           n AS raw_rows, n - d AS duplicate_rows, null_cells
    FROM base, dist, v
)
SELECT completeness, uniqueness, validity, (completeness + uniqueness) / 2 AS consistency,
       0.35 * completeness + 0.25 * uniqueness + 0.25 * validity + 0.15 * (completeness + uniqueness) / 2 AS score,
       raw_rows, duplicate_rows, null_cells
FROM s
