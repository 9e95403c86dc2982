WITH b AS (
    SELECT CASE WHEN time_taken_min > -1 AND time_taken_min <= 30 THEN 'On Target'
                WHEN time_taken_min > 30 AND time_taken_min <= 40 THEN 'At Risk'
                WHEN time_taken_min > 40 AND time_taken_min <= 999 THEN 'SLA Breached' END AS band
    FROM current_orders
), names(band, band_order) AS (VALUES ('On Target', 1), ('At Risk', 2), ('SLA Breached', 3))
SELECT n.band, n.band_order, count(b.band) AS orders,
       coalesce(100.0 * count(b.band) / nullif((SELECT count(*) FROM b), 0), 0) AS pct
FROM names n LEFT JOIN b ON b.band = n.band GROUP BY n.band, n.band_order ORDER BY n.band_order
