-- One audit row of the cleaning run.
WITH flags AS (
    SELECT count(*) FILTER (WHERE {num:time_taken_min} IS NOT NULL
                              AND NOT ({num:time_taken_min} > 0 AND {num:time_taken_min} <= 180))
         + count(*) FILTER (WHERE {num:distance_km} IS NOT NULL
                              AND NOT ({num:distance_km} > 0 AND {num:distance_km} <= 100)) AS invalid,
           count(*) AS deduped
    FROM dedup
), dropped AS (
    SELECT count(*) FILTER (WHERE time_taken_min IS NULL AND distance_km IS NULL) AS dropped FROM typed
), cells AS (
    SELECT count(*) - count(order_code) + count(*) - count(courier_code) + count(*) - count(courier_age) + count(*) - count(courier_rating) + count(*) - count(rest_lat) + count(*) - count(rest_lon) + count(*) - count(drop_lat) + count(*) - count(drop_lon) + count(*) - count(order_date) + count(*) - count(order_ts) + count(*) - count(time_ordered) + count(*) - count(time_picked) + count(*) - count(weather) + count(*) - count(traffic) + count(*) - count(vehicle_condition) + count(*) - count(order_type) + count(*) - count(vehicle_type) + count(*) - count(multiple_deliveries) + count(*) - count(festival) + count(*) - count(city) + count(*) - count(time_taken_min) + count(*) - count(distance_km) + count(*) - count(speed_label) + count(*) - count(source_file) + count(*) - count(landed_at) AS null_cells, count(*) AS final_rows FROM clean
)
SELECT (SELECT count(*) FROM delivery_orders) AS rows_loaded,
       (SELECT count(*) FROM delivery_orders) - flags.deduped AS duplicates_removed,
       flags.invalid AS invalid_values_flagged,
       dropped.dropped AS rows_dropped_unusable,
       cells.null_cells,
       CAST(25 AS INTEGER) AS columns_out,
       cells.final_rows
FROM flags, dropped, cells
