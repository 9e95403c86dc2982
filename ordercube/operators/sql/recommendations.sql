-- Operational recommendations fired by fixed rules, with a fallback.
WITH h AS (SELECT hour, avg(is_delayed) AS r FROM current_orders WHERE hour IS NOT NULL GROUP BY hour),
top3 AS (SELECT hour, r, row_number() OVER (ORDER BY r DESC, hour) AS k FROM h),
r6 AS (
    SELECT 'R6' AS rule_id,
           string_agg(CAST(hour AS VARCHAR) || ':00', ', ' ORDER BY k) FILTER (WHERE k <= 3) AS subject,
           max(r) AS value, avg(r) AS baseline
    FROM top3 HAVING max(r) > 1.1 * avg(r)
),
t AS (SELECT traffic AS label, avg(is_delayed) AS r FROM current_orders WHERE traffic IS NOT NULL GROUP BY 1),
r7 AS (SELECT 'R7' AS rule_id, label AS subject, r AS value, NULL::DOUBLE AS baseline
       FROM (SELECT * FROM t ORDER BY r DESC, label LIMIT 1) WHERE r > 0.5),
p AS (SELECT quantile_cont(distance_km, 0.8) AS p80, avg(is_delayed) AS overall FROM current_orders),
far AS (SELECT count(*) AS n, avg(is_delayed) AS r FROM current_orders, p WHERE distance_km > p.p80),
r8 AS (SELECT 'R8' AS rule_id, NULL::VARCHAR AS subject, far.r AS value, p.overall AS baseline
       FROM far, p WHERE far.n > 20 AND far.r > 1.2 * p.overall),
v AS (SELECT vehicle_type AS label, avg(time_taken_min) AS m FROM current_orders WHERE vehicle_type IS NOT NULL
      GROUP BY 1 HAVING avg(time_taken_min) IS NOT NULL),
r9 AS (SELECT 'R9' AS rule_id, hi.label || ' over ' || lo.label AS subject, hi.m AS value, lo.m AS baseline
       FROM (SELECT * FROM v ORDER BY m DESC, label LIMIT 1) hi, (SELECT * FROM v ORDER BY m, label LIMIT 1) lo
       WHERE (SELECT count(*) FROM v) >= 2 AND hi.m - lo.m > 3),
w AS (SELECT weather AS label, avg(is_delayed) AS r FROM current_orders WHERE weather IS NOT NULL GROUP BY 1),
r10 AS (SELECT 'R10' AS rule_id, label AS subject, r AS value, NULL::DOUBLE AS baseline
        FROM (SELECT * FROM w ORDER BY r DESC, label LIMIT 1) WHERE r > 0.5),
fired AS (SELECT * FROM r6 UNION ALL SELECT * FROM r7 UNION ALL SELECT * FROM r8 UNION ALL SELECT * FROM r9
          UNION ALL SELECT * FROM r10)
SELECT * FROM fired
UNION ALL
SELECT 'R11', NULL, NULL, NULL WHERE (SELECT count(*) FROM fired) = 0
