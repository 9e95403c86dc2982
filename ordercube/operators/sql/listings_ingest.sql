-- Normalised restaurant records of accepted listing pulls, at most 200 per pull.
WITH ok AS (
    SELECT p.* FROM listing_pulls p JOIN service_areas a ON a.area_id = p.area_id
    WHERE p.http_status = 200 AND p.body IS NOT NULL AND json_valid(p.body) AND json_type(p.body) = 'OBJECT'
      AND json_type(p.body, '$.elements') = 'ARRAY'
), el AS (
    SELECT pull_id, area_id, fetched_at, i AS position, json_extract(body, '$.elements[' || i || ']') AS e
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.elements') AS BIGINT))) AS i FROM ok)
), parsed AS (
    SELECT *, json_extract_string(e, '$.lat') AS lat_text, json_extract_string(e, '$.lon') AS lon_text FROM el
), typed AS (
    SELECT *, {tnum:lat_text} AS lat, {tnum:lon_text} AS lon FROM parsed
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY pull_id ORDER BY position) AS k FROM typed
    WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.type') = 'node'
      AND lat IS NOT NULL AND lon IS NOT NULL
), tags AS (
    SELECT *, json_extract_string(e, '$.tags.name') AS t_name, json_extract_string(e, '$.tags.amenity') AS t_amenity,
           json_extract_string(e, '$.tags.cuisine') AS t_cuisine,
           json_extract_string(e, '$.tags.opening_hours') AS t_hours,
           json_extract_string(e, '$.tags."addr:full"') AS t_full,
           json_extract_string(e, '$.tags."addr:housenumber"') AS t_no,
           json_extract_string(e, '$.tags."addr:street"') AS t_street,
           json_extract_string(e, '$.tags."addr:suburb"') AS t_suburb,
           json_extract_string(e, '$.tags."addr:city"') AS t_city,
           json_extract_string(e, '$.tags."addr:postcode"') AS t_post
    FROM kept WHERE k <= 200
), parts AS (
    SELECT *, {trim:t_no} AS p1, {trim:t_street} AS p2, {trim:t_suburb} AS p3, {trim:t_city} AS p4,
           {trim:t_post} AS p5 FROM tags
)
SELECT pull_id, area_id, fetched_at, CAST(position AS INTEGER) AS position,
       'node/' || json_extract_string(e, '$.id') AS place_id,
       CASE WHEN t_name IS NULL OR t_name = '' THEN 'Unnamed' ELSE t_name END AS name,
       coalesce(nullif(t_amenity, ''), '') AS category,
       coalesce(nullif(t_cuisine, ''), '') AS cuisine,
       coalesce(nullif(t_hours, ''), '') AS opening_hours,
       CASE WHEN t_full IS NOT NULL AND t_full <> '' THEN t_full
            ELSE concat_ws(' ', nullif(p1, ''), nullif(p2, ''), nullif(p3, ''), nullif(p4, ''), nullif(p5, '')) END
           AS address,
       lat, lon
FROM parts
