-- Baskets of 'attribute_value' items, top 120 items kept.
WITH b AS (
    SELECT order_code, ['weather_' || replace(trim(coalesce(weather, 'Unknown')), ' ', '_'),
                        'traffic_' || replace(trim(coalesce(traffic, 'Unknown')), ' ', '_'),
                        'vehicle_' || replace(trim(coalesce(vehicle_type, 'Unknown')), ' ', '_'),
                        'order_type_' || replace(trim(coalesce(order_type, 'Unknown')), ' ', '_'),
                        'city_' || replace(trim(coalesce(city, 'Unknown')), ' ', '_'),
                        'festival_' || replace(trim(coalesce(festival, 'Unknown')), ' ', '_'),
                        'delay_band_' || replace(trim(coalesce(delay_band, 'Unknown')), ' ', '_')] AS all_items
    FROM current_orders
), top AS (
    SELECT item FROM (SELECT unnest(all_items) AS item FROM b) GROUP BY item
    ORDER BY count(*) DESC, item LIMIT 120
), topl AS (SELECT list(item) AS l FROM top
)
SELECT order_code, list_sort(list_filter(all_items, lambda x: list_contains(topl.l, x))) AS items
FROM b, topl
