-- Every item's latest availability text and its category as a number, null if unreadable.
-- uses: property_observations, latest_properties
SELECT item_id, available,
       CASE WHEN regexp_full_match(categoryid, '[0-9]+') THEN try_cast(categoryid AS BIGINT) END
           AS category
FROM (SELECT DISTINCT item_id FROM property_observations)
LEFT JOIN latest_properties USING (item_id)
