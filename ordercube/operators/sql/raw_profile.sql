-- Per-column profile of the raw order table as stored.
WITH p AS (
    SELECT 'order_code' AS column_name, 'string' AS data_type, count(*) - count(order_code) AS null_count, count(DISTINCT order_code) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'courier_code' AS column_name, 'string' AS data_type, count(*) - count(courier_code) AS null_count, count(DISTINCT courier_code) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'courier_age' AS column_name, 'string' AS data_type, count(*) - count(courier_age) AS null_count, count(DISTINCT courier_age) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'courier_rating' AS column_name, 'string' AS data_type, count(*) - count(courier_rating) AS null_count, count(DISTINCT courier_rating) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'rest_lat' AS column_name, 'string' AS data_type, count(*) - count(rest_lat) AS null_count, count(DISTINCT rest_lat) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'rest_lon' AS column_name, 'string' AS data_type, count(*) - count(rest_lon) AS null_count, count(DISTINCT rest_lon) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'drop_lat' AS column_name, 'string' AS data_type, count(*) - count(drop_lat) AS null_count, count(DISTINCT drop_lat) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'drop_lon' AS column_name, 'string' AS data_type, count(*) - count(drop_lon) AS null_count, count(DISTINCT drop_lon) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'order_date' AS column_name, 'string' AS data_type, count(*) - count(order_date) AS null_count, count(DISTINCT order_date) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'time_ordered' AS column_name, 'string' AS data_type, count(*) - count(time_ordered) AS null_count, count(DISTINCT time_ordered) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'time_picked' AS column_name, 'string' AS data_type, count(*) - count(time_picked) AS null_count, count(DISTINCT time_picked) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'weather' AS column_name, 'string' AS data_type, count(*) - count(weather) AS null_count, count(DISTINCT weather) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'traffic' AS column_name, 'string' AS data_type, count(*) - count(traffic) AS null_count, count(DISTINCT traffic) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'vehicle_condition' AS column_name, 'string' AS data_type, count(*) - count(vehicle_condition) AS null_count, count(DISTINCT vehicle_condition) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'order_type' AS column_name, 'string' AS data_type, count(*) - count(order_type) AS null_count, count(DISTINCT order_type) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'vehicle_type' AS column_name, 'string' AS data_type, count(*) - count(vehicle_type) AS null_count, count(DISTINCT vehicle_type) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'multiple_deliveries' AS column_name, 'string' AS data_type, count(*) - count(multiple_deliveries) AS null_count, count(DISTINCT multiple_deliveries) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'festival' AS column_name, 'string' AS data_type, count(*) - count(festival) AS null_count, count(DISTINCT festival) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'city' AS column_name, 'string' AS data_type, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'time_taken_min' AS column_name, 'string' AS data_type, count(*) - count(time_taken_min) AS null_count, count(DISTINCT time_taken_min) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'distance_km' AS column_name, 'string' AS data_type, count(*) - count(distance_km) AS null_count, count(DISTINCT distance_km) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'speed_label' AS column_name, 'string' AS data_type, count(*) - count(speed_label) AS null_count, count(DISTINCT speed_label) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'source_file' AS column_name, 'string' AS data_type, count(*) - count(source_file) AS null_count, count(DISTINCT source_file) AS distinct_count FROM delivery_orders
    UNION ALL SELECT 'landed_at' AS column_name, 'timestamp' AS data_type, count(*) - count(landed_at) AS null_count, count(DISTINCT landed_at) AS distinct_count FROM delivery_orders
)
SELECT p.*, (SELECT count(*) FROM delivery_orders) AS row_count,
       (SELECT count(*) FROM delivery_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_orders)) AS duplicate_rows
FROM p
