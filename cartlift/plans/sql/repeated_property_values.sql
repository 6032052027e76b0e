-- Every observation of a value but its first.
-- uses: property_observations
SELECT * FROM property_observations
QUALIFY row_number() OVER (PARTITION BY item_id, property, value ORDER BY "timestamp") > 1
