WITH p AS (SELECT quantile_cont(distance_km, 0.8) AS p80, avg(is_delayed) AS overall FROM current_orders)
SELECT p.p80, count(*) FILTER (WHERE c.distance_km > p.p80) AS far_orders,
       avg(c.is_delayed) FILTER (WHERE c.distance_km > p.p80) AS far_delay_rate,
       p.overall AS overall_delay_rate,
       CASE WHEN p.overall <> 0 THEN avg(c.is_delayed) FILTER (WHERE c.distance_km > p.p80) / p.overall END AS ratio
FROM current_orders c, p GROUP BY p.p80, p.overall
