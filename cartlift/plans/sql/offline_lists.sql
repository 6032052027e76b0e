-- The offline list of ten of every user who made a request or has a live event.
-- uses: rank_per_user, top_popular
WITH users AS (
    SELECT user_id FROM request_log WHERE user_id IS NOT NULL UNION SELECT user_id FROM live_events
)
SELECT user_id, rank AS "position", item_id, 'personal' AS source
FROM users JOIN rank_per_user USING (user_id)
WHERE rank <= 10
UNION ALL
SELECT user_id, rank, item_id, 'default'
FROM users JOIN top_popular ON rank <= 10
WHERE user_id NOT IN (SELECT user_id FROM stored_scores)
