-- The twenty properties with the most distinct pairs of item and value.
-- uses: property_observations
SELECT property, count(*) AS entries,
       row_number() OVER (ORDER BY count(*) DESC, property)::INTEGER AS rank
FROM (SELECT DISTINCT item_id, property, value FROM property_observations)
GROUP BY property
QUALIFY rank <= 20
