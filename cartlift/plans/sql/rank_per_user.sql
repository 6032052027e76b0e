-- All stored scores, ranked per user.
SELECT user_id, item_id, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rank
FROM stored_scores
