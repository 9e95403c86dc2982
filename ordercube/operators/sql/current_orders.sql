-- Current orders in DuckDB SQL, written independently of the Spark plan:
-- trim and null tokens, typed facts with range checks, day-first dates,
-- hour parsing, features, then the latest version per order_code.
-- Usable as a chain of common table expressions named norm, dedup, typed,
-- clean, hours, features and current_orders.
norm AS (
    SELECT
        {norm_columns},
        landed_at
    FROM delivery_orders
),
dedup AS (
    SELECT DISTINCT * FROM norm
),
typed AS (
    SELECT
        order_code, courier_code,
        {num:courier_age} AS courier_age,
        {num:courier_rating} AS courier_rating,
        {num:rest_lat} AS rest_lat,
        {num:rest_lon} AS rest_lon,
        {num:drop_lat} AS drop_lat,
        {num:drop_lon} AS drop_lon,
        order_date,
        CAST(CAST(COALESCE(try_strptime(order_date, '%d-%m-%Y'),
                           try_strptime(order_date, '%d/%m/%Y'),
                           try_strptime(order_date, '%Y-%m-%d')) AS DATE) AS TIMESTAMP) AS order_ts,
        time_ordered, time_picked, weather, traffic,
        {num:vehicle_condition} AS vehicle_condition,
        order_type, vehicle_type,
        {num:multiple_deliveries} AS multiple_deliveries,
        festival, city,
        CASE WHEN {num:time_taken_min} > 0 AND {num:time_taken_min} <= 180 THEN {num:time_taken_min} END AS time_taken_min,
        CASE WHEN {num:distance_km} > 0 AND {num:distance_km} <= 100 THEN {num:distance_km} END AS distance_km,
        speed_label, source_file, landed_at
    FROM {typed_source}
),
clean AS (
    SELECT * FROM typed WHERE time_taken_min IS NOT NULL OR distance_km IS NOT NULL
),
hours AS (
    SELECT *,
        CASE
            WHEN strpos(time_ordered, ':') > 0 THEN
                CASE WHEN regexp_full_match(split_part(time_ordered, ':', 1), '[+-]?[0-9]+')
                          AND TRY_CAST(split_part(time_ordered, ':', 1) AS BIGINT) BETWEEN 0 AND 23
                     THEN TRY_CAST(split_part(time_ordered, ':', 1) AS INTEGER) END
            WHEN {num:time_ordered} >= 0 AND {num:time_ordered} < 1 THEN CAST(floor({num:time_ordered} * 24) AS INTEGER)
            WHEN {num:time_ordered} >= 1 AND {num:time_ordered} <= 23 THEN CAST(floor({num:time_ordered}) AS INTEGER)
        END AS hour
    FROM clean
),
features AS (
    SELECT *,
        CAST(year(order_ts) AS INTEGER) AS year,
        CAST(month(order_ts) AS INTEGER) AS month,
        CAST(day(order_ts) AS INTEGER) AS day,
        dayname(order_ts) AS weekday,
        CASE WHEN isodow(order_ts) >= 6 THEN 1 ELSE 0 END AS is_weekend,
        CASE WHEN hour IN (12, 13, 19, 20, 21) THEN 1 ELSE 0 END AS is_peak,
        distance_km / (time_taken_min / 60.0) AS speed_kmph,
        CASE WHEN time_taken_min > 35 THEN 1 ELSE 0 END AS is_delayed,
        CASE WHEN time_taken_min IS NULL THEN 'unknown'
             WHEN time_taken_min <= 25 THEN 'on-time'
             WHEN time_taken_min <= 35 THEN 'at-risk'
             WHEN time_taken_min <= 45 THEN 'delayed'
             ELSE 'severely-delayed' END AS delay_band
    FROM hours
),
current_orders AS (
    SELECT * EXCLUDE (version_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_code
                                     ORDER BY landed_at DESC NULLS LAST, time_taken_min DESC NULLS LAST,
                                              distance_km, source_file, courier_code, courier_age, courier_rating,
                                              rest_lat, rest_lon, drop_lat, drop_lon, order_date, time_ordered,
                                              time_picked, weather, traffic, vehicle_condition, order_type,
                                              vehicle_type, multiple_deliveries, festival, city, speed_label
                                     ) AS version_rank
        FROM features
    ) WHERE version_rank = 1
)
