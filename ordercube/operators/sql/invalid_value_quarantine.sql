-- Rejected time and distance values of the de-duplicated rows, with reasons.
WITH r AS (
    SELECT order_code, landed_at, source_file, time_taken_min AS t_raw, distance_km AS d_raw,
           {num:time_taken_min} AS t, {num:distance_km} AS d
    FROM dedup
), f AS (
    SELECT *, NOT (t > 0 AND t <= 180 AND t IS NOT NULL) AND NOT (d > 0 AND d <= 100 AND d IS NOT NULL) AS dropped
    FROM r
)
SELECT order_code, landed_at, source_file, 'time_taken_min' AS field, t_raw AS raw_value,
       CASE WHEN t IS NULL THEN 'not_a_number' ELSE 'out_of_range' END AS reason, dropped
FROM f WHERE t_raw IS NOT NULL AND (t IS NULL OR NOT (t > 0 AND t <= 180))
UNION ALL
SELECT order_code, landed_at, source_file, 'distance_km', d_raw,
       CASE WHEN d IS NULL THEN 'not_a_number' ELSE 'out_of_range' END, dropped
FROM f WHERE d_raw IS NOT NULL AND (d IS NULL OR NOT (d > 0 AND d <= 100))
