WITH per AS (
    SELECT distance_km, sum(time_taken_min) AS s, count(time_taken_min) AS n
    FROM current_orders WHERE distance_km IS NOT NULL GROUP BY 1
), e AS (
    SELECT a.distance_km, CASE WHEN sum(b.n) > 0 THEN sum(b.s) / sum(b.n) END AS expected_time
    FROM per a JOIN per b ON b.distance_km >= a.distance_km - 1 AND b.distance_km <= a.distance_km + 1
    GROUP BY a.distance_km
)
SELECT x.order_code, x.distance_km, x.time_taken_min, e.expected_time,
       CASE WHEN e.expected_time <> 0 THEN x.time_taken_min - e.expected_time END AS deviation,
       CASE WHEN x.time_taken_min - e.expected_time > 10 AND e.expected_time <> 0 THEN 'slow_for_distance'
            ELSE 'unusual' END AS note
FROM current_orders x LEFT JOIN e ON e.distance_km = x.distance_km
