-- Order codes with two or more cleaned versions, and the kept time.
SELECT f.order_code, count(*) AS versions, min(f.landed_at) AS first_landed, max(f.landed_at) AS last_landed,
       min(f.time_taken_min) AS min_time, max(f.time_taken_min) AS max_time,
       any_value(c.time_taken_min) AS kept_time
FROM features f JOIN current_orders c USING (order_code)
GROUP BY f.order_code HAVING count(*) >= 2
