-- The three lists of five of every requesting user.
-- uses: offline_recs, ordered_live_events, ordered_neighbours
WITH first_offers AS (
    SELECT user_id, item_id_sim, score, "position" AS age, place
    FROM ordered_live_events JOIN ordered_neighbours ON item_id_init = item_id
    WHERE "position" <= 5 AND place <= 5
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id_sim
                               ORDER BY score DESC, age, place) = 1
), online AS (
    SELECT user_id, item_id_sim,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, age, place) AS "position"
    FROM first_offers
), places AS (
    SELECT user_id, "position", item_id, item_id_sim,
           if("position" % 2 = 1, coalesce(item_id, item_id_sim), coalesce(item_id_sim, item_id))
               AS winner
    FROM offline_recs FULL JOIN online USING (user_id, "position")
    WHERE "position" <= 5
), lists AS (
    SELECT user_id,
           list(item_id ORDER BY "position") FILTER (item_id IS NOT NULL) AS offline_items,
           list(item_id_sim ORDER BY "position") FILTER (item_id_sim IS NOT NULL) AS online_items,
           list(winner ORDER BY "position") FILTER ("position" = first_place) AS recs
    FROM (SELECT *, min("position") OVER (PARTITION BY user_id, winner) AS first_place FROM places)
    GROUP BY user_id
)
SELECT user_id, if(user_id IN (SELECT user_id FROM stored_scores), 'personal', 'default') AS source,
       coalesce(offline_items, []) AS offline_items, coalesce(online_items, []) AS online_items,
       coalesce(recs, []) AS recs
FROM (SELECT DISTINCT user_id FROM request_log WHERE user_id IS NOT NULL)
LEFT JOIN lists USING (user_id)
