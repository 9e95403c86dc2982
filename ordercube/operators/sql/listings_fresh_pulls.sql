-- Accepted pulls under the per-area 15-minute freshness rule, with record counts.
WITH RECURSIVE ok AS (
    SELECT p.pull_id, p.area_id, p.fetched_at,
           row_number() OVER (PARTITION BY p.area_id ORDER BY p.fetched_at, p.pull_id) AS rn
    FROM listing_pulls p JOIN service_areas a ON a.area_id = p.area_id
    WHERE p.http_status = 200 AND p.body IS NOT NULL AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
      AND json_type(p.body, '$.elements') = 'ARRAY'
), nx AS (
    SELECT a.pull_id,
           (SELECT b.pull_id FROM ok b WHERE b.area_id = a.area_id AND b.fetched_at >= a.fetched_at + INTERVAL 900 SECOND
            ORDER BY b.fetched_at, b.pull_id LIMIT 1) AS nxt
    FROM ok a
), chain(pull_id) AS (
    SELECT pull_id FROM ok WHERE rn = 1
    UNION ALL
    SELECT nx.nxt FROM chain JOIN nx ON nx.pull_id = chain.pull_id WHERE nx.nxt IS NOT NULL
), records AS (
    SELECT pull_id, count(*) AS n FROM ingested GROUP BY pull_id
)
SELECT ok.pull_id, ok.area_id, ok.fetched_at, coalesce(records.n, 0) AS records
FROM ok JOIN chain USING (pull_id) LEFT JOIN records USING (pull_id)
