-- The current value of every property of every item.
-- uses: property_observations
SELECT item_id, property, "timestamp", value
FROM property_observations
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id, property ORDER BY "timestamp" DESC, value DESC) = 1
