-- The three closest neighbours of the items in the live events.
-- uses: ordered_neighbours
SELECT item_id_init AS item_id, place AS "position", item_id_sim, score
FROM ordered_neighbours
WHERE place <= 3 AND item_id_init IN (SELECT item_id FROM live_events)
