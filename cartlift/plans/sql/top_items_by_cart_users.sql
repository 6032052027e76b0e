-- The ten items with the most cart users.
-- uses: top_items_by_users
SELECT itemid AS item_id, count(DISTINCT visitorid) AS users,
       row_number() OVER (ORDER BY count(DISTINCT visitorid) DESC, itemid)::INTEGER AS rank,
       itemid IN (SELECT item_id FROM top_items_by_users) AS in_overall_top
FROM visitor_events
WHERE event = 'addtocart'
GROUP BY itemid
QUALIFY rank <= 10
