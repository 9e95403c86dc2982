WITH p AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE distance_km IS NOT NULL AND time_taken_min IS NOT NULL) AS pairs,
           covar_pop(distance_km, time_taken_min) AS cov,
           stddev_pop(distance_km) FILTER (WHERE time_taken_min IS NOT NULL) AS sx,
           stddev_pop(time_taken_min) FILTER (WHERE distance_km IS NOT NULL) AS sy
    FROM current_orders)
SELECT pairs, CASE WHEN n > 10 AND pairs >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS corr FROM p
