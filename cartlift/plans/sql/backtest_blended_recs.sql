-- Precision and recall of the three lists of five on the carts of the holdout.
-- uses: study_events, rank_per_user, top_popular, ordered_neighbours
WITH truth AS (
    SELECT DISTINCT user_id, item_id, true AS hit
    FROM study_events WHERE split = 'holdout' AND event = 'addtocart'
), users AS (
    SELECT user_id, count(*) AS wanted FROM truth GROUP BY user_id
), offline AS (
    SELECT user_id, rank AS place, item_id
    FROM users JOIN rank_per_user USING (user_id) WHERE rank <= 5
    UNION ALL
    SELECT user_id, rank, item_id FROM users JOIN top_popular ON rank <= 5
    WHERE user_id NOT IN (SELECT user_id FROM stored_scores)
), seeds AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY millis DESC, item_id DESC) AS age
    FROM study_events SEMI JOIN users USING (user_id)
    WHERE split <> 'holdout'
    QUALIFY age <= 5
), first_offers AS (
    SELECT user_id, item_id_sim, score, age, place AS closeness
    FROM seeds JOIN ordered_neighbours ON item_id_init = item_id AND place <= 5
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id_sim
                               ORDER BY score DESC, age, place) = 1
), online AS (
    SELECT user_id, item_id_sim AS item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY score DESC, age, closeness) AS place
    FROM first_offers
    QUALIFY place <= 5
), listed AS (
    SELECT 'offline' AS list_name, user_id, item_id FROM offline
    UNION SELECT 'online', user_id, item_id FROM online
    UNION SELECT 'blended', user_id,
                 if(place % 2 = 1, coalesce(f.item_id, n.item_id), coalesce(n.item_id, f.item_id))
          FROM offline f FULL JOIN online n USING (user_id, place)
), ratios AS (
    SELECT list_name, count(hit) / count(*) AS p, count(hit) / wanted AS r
    FROM listed LEFT JOIN truth USING (user_id, item_id) JOIN users USING (user_id)
    GROUP BY list_name, user_id, wanted
), names AS (
    SELECT unnest(['offline', 'online', 'blended']) AS list_name, count(*) AS users FROM users
)
SELECT list_name, users, coalesce(sum(p), 0) / nullif(users, 0) AS precision_5,
       coalesce(sum(r), 0) / nullif(users, 0) AS recall_5
FROM names LEFT JOIN ratios USING (list_name)
GROUP BY list_name, users
