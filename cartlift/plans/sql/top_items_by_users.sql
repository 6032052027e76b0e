-- The ten items with the most users.
SELECT itemid AS item_id, count(DISTINCT visitorid) AS users,
       row_number() OVER (ORDER BY count(DISTINCT visitorid) DESC, itemid)::INTEGER AS rank
FROM visitor_events
GROUP BY itemid
QUALIFY rank <= 10
