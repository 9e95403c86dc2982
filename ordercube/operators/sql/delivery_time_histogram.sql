WITH v AS (SELECT time_taken_min AS v FROM current_orders WHERE time_taken_min IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM v HAVING count(*) > 0),
edges AS (SELECT i AS bin,
                 lo + i * ((hi - lo) / 20) AS bin_lo,
                 CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS bin_hi
          FROM r, range(20) t(i))
SELECT CAST(e.bin AS INTEGER) AS bin, e.bin_lo, e.bin_hi,
       CAST(CAST(round_even(e.bin_lo, 0) AS BIGINT) AS VARCHAR) || '-' ||
       CAST(CAST(round_even(e.bin_hi, 0) AS BIGINT) AS VARCHAR) AS label,
       (SELECT count(*) FROM v WHERE v.v >= e.bin_lo AND (v.v < e.bin_hi OR (e.bin = 19 AND v.v <= e.bin_hi))) AS orders
FROM edges e ORDER BY bin
