-- Events on unknown items, under both rules.
-- uses: common_items, property_observations
SELECT *, orphan_events / nullif(total_events, 0) AS orphan_share
FROM (
    SELECT 'any_property' AS known_by, count(*) AS total_events,
           count(*) FILTER (itemid NOT IN (SELECT item_id FROM property_observations))
               AS orphan_events
    FROM visitor_events
    UNION ALL
    SELECT 'common_property', count(*),
           count(*) FILTER (itemid NOT IN (SELECT item_id FROM common_items))
    FROM visitor_events
)
