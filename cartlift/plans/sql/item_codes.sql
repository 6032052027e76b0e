-- The dense code of every item that has a property.
-- uses: property_observations
SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS item_id_enc
FROM (SELECT DISTINCT item_id FROM property_observations)
