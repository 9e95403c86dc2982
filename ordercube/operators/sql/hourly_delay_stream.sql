-- Records received, timed and delayed per one-hour window of landed_at.
WITH r AS (
    SELECT landed_at, CASE WHEN (CASE WHEN regexp_full_match(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE)) THEN TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE) END) > 0 AND (CASE WHEN regexp_full_match(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE)) THEN TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE) END) <= 180 THEN (CASE WHEN regexp_full_match(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE)) THEN TRY_CAST(CASE WHEN regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') IN ('nan', 'NaN', 'null', 'NULL', 'None', 'NaT', '') THEN NULL ELSE regexp_replace(time_taken_min, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS DOUBLE) END) END AS t FROM delivery_orders
)
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, landed_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS received, count(t) AS timed, count(*) FILTER (WHERE t > 35) AS delayed, avg(t) AS avg_time
FROM r GROUP BY 1, 2
