-- The answer to every request, from the user's live events up to its time.
-- uses: rank_per_user, top_popular, ordered_neighbours
WITH requests AS (
    SELECT request_id, ts, endpoint, user_id, coalesce(k, 10) AS k
    FROM request_log WHERE user_id IS NOT NULL
), offline AS (
    SELECT request_id, rank AS place, item_id
    FROM (SELECT r.*, rank, item_id FROM requests r JOIN rank_per_user s
              ON s.user_id = r.user_id AND rank <= k
          UNION ALL
          SELECT r.*, rank, item_id FROM requests r JOIN top_popular ON rank <= k
          WHERE user_id NOT IN (SELECT user_id FROM stored_scores))
    WHERE endpoint IN ('/recommendations', '/recommendations_offline')
), seeds AS (
    SELECT request_id, k, item_id,
           row_number() OVER (PARTITION BY request_id ORDER BY e.ts DESC, seq DESC, item_id DESC)
               AS age
    FROM requests r JOIN live_events e ON e.user_id = r.user_id AND e.ts <= r.ts
    WHERE endpoint IN ('/recommendations', '/recommendations_online')
    QUALIFY age <= least(k, 11)
), first_offers AS (
    SELECT request_id, k, item_id_sim, score, age, place AS closeness
    FROM seeds JOIN ordered_neighbours ON item_id_init = item_id AND place <= k
    QUALIFY row_number() OVER (PARTITION BY request_id, item_id_sim
                               ORDER BY score DESC, age, place) = 1
), online AS (
    SELECT request_id, item_id_sim AS item_id,
           row_number() OVER (PARTITION BY request_id ORDER BY score DESC, age, closeness) AS place
    FROM first_offers
    QUALIFY place <= k
), places AS (
    SELECT request_id, place,
           if(place % 2 = 1, coalesce(f.item_id, n.item_id), coalesce(n.item_id, f.item_id))
               AS item_id
    FROM offline f FULL JOIN online n USING (request_id, place)
), answers AS (
    SELECT request_id, place, item_id FROM places JOIN requests USING (request_id)
    QUALIFY endpoint = '/recommendations_offline'
         OR row_number() OVER (PARTITION BY request_id, item_id ORDER BY place) = 1
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY place)::INTEGER AS "position", item_id
FROM answers
