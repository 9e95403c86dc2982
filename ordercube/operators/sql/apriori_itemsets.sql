-- Frequent itemsets of one to three items with support of at least 0.05.
WITH base AS (
    SELECT ['weather_' || replace(trim(coalesce(weather, 'Unknown')), ' ', '_'),
            'traffic_' || replace(trim(coalesce(traffic, 'Unknown')), ' ', '_'),
            'vehicle_' || replace(trim(coalesce(vehicle_type, 'Unknown')), ' ', '_'),
            'order_type_' || replace(trim(coalesce(order_type, 'Unknown')), ' ', '_'),
            'city_' || replace(trim(coalesce(city, 'Unknown')), ' ', '_'),
            'festival_' || replace(trim(coalesce(festival, 'Unknown')), ' ', '_'),
            'delay_band_' || replace(trim(coalesce(delay_band, 'Unknown')), ' ', '_')] AS all_items
    FROM current_orders
), top AS (
    SELECT item FROM (SELECT unnest(all_items) AS item FROM base) GROUP BY item
    ORDER BY count(*) DESC, item LIMIT 120
), topl AS (
    SELECT list(item) AS l FROM top
), b AS (
    SELECT row_number() OVER () AS bid, list_sort(list_filter(all_items, lambda x: list_contains(topl.l, x))) AS items
    FROM base, topl
), e AS (SELECT bid, unnest(items) AS item FROM b),
one AS (SELECT [item] AS items, count(*) AS c FROM e GROUP BY item),
two AS (SELECT [a.item, b2.item] AS items, count(*) AS c FROM e a JOIN e b2 ON a.bid = b2.bid AND a.item < b2.item
        GROUP BY a.item, b2.item),
three AS (SELECT [a.item, b2.item, c3.item] AS items, count(*) AS c
          FROM e a JOIN e b2 ON a.bid = b2.bid AND a.item < b2.item JOIN e c3 ON c3.bid = a.bid AND b2.item < c3.item
          GROUP BY a.item, b2.item, c3.item),
alls AS (SELECT * FROM one UNION ALL SELECT * FROM two UNION ALL SELECT * FROM three)
SELECT items, CAST(len(items) AS INTEGER) AS size, c AS support_count, c / (SELECT count(*) FROM b) AS support
FROM alls WHERE c >= ceil(0.05 * (SELECT count(*) FROM b))
