-- Every item's stored neighbours, numbered from the closest.
SELECT item_id_init, item_id_sim, score,
       row_number() OVER (PARTITION BY item_id_init ORDER BY score DESC, item_id_sim)::INTEGER
           AS place
FROM stored_neighbours
WHERE item_id_sim IS NOT NULL
