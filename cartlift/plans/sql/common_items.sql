-- The items that have one of the twelve common properties.
-- uses: property_observations
SELECT DISTINCT item_id
FROM property_observations
WHERE property IN ('available', 'categoryid', '790', '888', '283', '6', '678', '364', '776', '764',
                   '159', '112')
