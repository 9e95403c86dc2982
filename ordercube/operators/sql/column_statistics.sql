WITH long AS (
    SELECT measure, v FROM (
        SELECT time_taken_min, distance_km, courier_rating, courier_age, CAST(hour AS DOUBLE) AS hour,
               multiple_deliveries, speed_kmph FROM current_orders
    ) UNPIVOT INCLUDE NULLS (v FOR measure IN
        (time_taken_min, distance_km, courier_rating, courier_age, hour, multiple_deliveries, speed_kmph))
), freq AS (
    SELECT measure, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY 1, 2
), modes AS (
    SELECT measure, v AS mode FROM (
        SELECT *, row_number() OVER (PARTITION BY measure ORDER BY n DESC, v) AS r FROM freq) WHERE r = 1
)
SELECT l.measure, count(v) AS non_null, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.8) AS p80, m.mode
FROM long l LEFT JOIN modes m USING (measure) GROUP BY l.measure, m.mode
