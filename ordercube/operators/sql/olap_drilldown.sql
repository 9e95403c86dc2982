SELECT 'hour' AS level, label, value,
       CAST(row_number() OVER (ORDER BY value NULLS LAST, label) AS INTEGER) AS position
FROM (SELECT CAST(hour AS VARCHAR) AS label, avg(time_taken_min) AS value
      FROM current_orders WHERE hour IS NOT NULL GROUP BY 1)
ORDER BY position LIMIT 50
