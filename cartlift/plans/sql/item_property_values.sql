-- All values of the most observed item.
-- uses: property_observations
SELECT DISTINCT item_id, property, value
FROM property_observations
WHERE item_id = (SELECT item_id FROM property_observations
                 GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
