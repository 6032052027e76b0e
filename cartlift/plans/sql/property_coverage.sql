-- Items with a common property, and all items.
-- uses: common_items, property_observations
SELECT (SELECT count(*) FROM common_items) AS covered_items, count(DISTINCT item_id) AS all_items
FROM property_observations
