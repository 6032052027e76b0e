-- Cleaned events on known items, with the item's latest state.
-- uses: clean_events, item_states
SELECT e.*, s.available, coalesce(s.category, 0) AS categoryid, t.parentid
FROM clean_events e
JOIN item_states s ON s.item_id = e.item_id
LEFT JOIN category_tree t ON t.categoryid = coalesce(s.category, 0)
