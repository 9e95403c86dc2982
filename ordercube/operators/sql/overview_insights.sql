-- Rule-based insights with typed evidence.
WITH h AS (SELECT hour, avg(time_taken_min) AS m FROM current_orders WHERE hour IS NOT NULL GROUP BY hour
           HAVING avg(time_taken_min) IS NOT NULL),
t AS (SELECT traffic AS label, avg(time_taken_min) AS m FROM current_orders WHERE traffic IS NOT NULL GROUP BY 1
      HAVING avg(time_taken_min) IS NOT NULL),
w AS (SELECT weather AS label, avg(is_delayed) AS r FROM current_orders WHERE weather IS NOT NULL GROUP BY 1),
c AS (SELECT city AS label, avg(is_delayed) AS r FROM current_orders WHERE city IS NOT NULL GROUP BY 1),
k AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE distance_km IS NOT NULL AND time_taken_min IS NOT NULL) AS pairs,
           covar_pop(distance_km, time_taken_min) AS cov,
           stddev_pop(distance_km) FILTER (WHERE time_taken_min IS NOT NULL) AS sx,
           stddev_pop(time_taken_min) FILTER (WHERE distance_km IS NOT NULL) AS sy
    FROM current_orders),
corr AS (SELECT CASE WHEN n > 10 AND pairs >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS v FROM k)
SELECT 'R1' AS rule_id, CAST(hour AS VARCHAR) AS subject, m AS value, NULL::VARCHAR AS other,
       NULL::DOUBLE AS other_value, 'warning' AS severity
FROM (SELECT * FROM h ORDER BY m DESC, hour LIMIT 1)
UNION ALL
SELECT 'R2', hi.label, hi.m, lo.label, lo.m, 'info'
FROM (SELECT * FROM t ORDER BY m DESC, label LIMIT 1) hi, (SELECT * FROM t ORDER BY m, label LIMIT 1) lo
WHERE (SELECT count(*) FROM t) >= 2
UNION ALL
SELECT 'R3', NULL, v, NULL, NULL, CASE WHEN v >= 0.5 THEN 'warning' ELSE 'info' END FROM corr WHERE v IS NOT NULL
UNION ALL
SELECT 'R4', label, r, NULL, NULL, CASE WHEN r > 0.5 THEN 'warning' ELSE 'info' END
FROM (SELECT * FROM w ORDER BY r DESC, label LIMIT 1)
UNION ALL
SELECT 'R5', hi.label, hi.r, lo.label, lo.r, 'info'
FROM (SELECT * FROM c ORDER BY r DESC, label LIMIT 1) hi, (SELECT * FROM c ORDER BY r, label LIMIT 1) lo
WHERE (SELECT count(*) FROM c) >= 2
