SELECT CAST(row_number() OVER (ORDER BY distance_km DESC NULLS LAST, order_code) AS INTEGER) AS rank,
       order_code, distance_km, time_taken_min, city, traffic
FROM current_orders ORDER BY distance_km DESC NULLS LAST, order_code LIMIT 5
