-- Latest in-box restaurants and fast-food places per area from fresh pulls.
WITH x AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.area_id, i.place_id ORDER BY i.fetched_at DESC, i.pull_id DESC) AS r
    FROM ingested i JOIN fresh f USING (pull_id) JOIN service_areas a ON a.area_id = i.area_id
    WHERE i.category IN ('restaurant', 'fast_food')
      AND i.lat BETWEEN a.south AND a.north AND i.lon BETWEEN a.west AND a.east
)
SELECT area_id, place_id, name, category, cuisine, address, lat, lon, fetched_at, pull_id FROM x WHERE r = 1
