-- The ten best neighbours of each user's ten newest items.
-- uses: recent_items, ordered_neighbours
WITH first_offers AS (
    SELECT user_id, item_id_sim, score, r."position" AS age, place
    FROM recent_items r JOIN ordered_neighbours ON item_id_init = item_id AND place <= 10
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id_sim
                               ORDER BY score DESC, age, place) = 1
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, age, place)::INTEGER
           AS "position",
       item_id_sim AS item_id, score
FROM first_offers
QUALIFY "position" <= 10
