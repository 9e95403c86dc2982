WITH cells AS (
    SELECT vehicle_type AS row_label, weather AS col_label, avg(time_taken_min) AS value
    FROM current_orders WHERE vehicle_type IS NOT NULL AND weather IS NOT NULL GROUP BY 1, 2
), kept AS (
    SELECT row_label FROM cells GROUP BY row_label HAVING count(value) > 0
), cols AS (
    SELECT DISTINCT col_label FROM cells WHERE row_label IN (SELECT row_label FROM kept)
), means AS (
    SELECT vehicle_type AS row_label, avg(time_taken_min) AS row_mean
    FROM current_orders WHERE vehicle_type IS NOT NULL GROUP BY 1
)
SELECT k.row_label, c.col_label, coalesce(x.value, 0) AS value, m.row_mean
FROM kept k CROSS JOIN cols c
LEFT JOIN cells x ON x.row_label = k.row_label AND x.col_label = c.col_label
LEFT JOIN means m ON m.row_label = k.row_label
