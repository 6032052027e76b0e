-- Each user's five best rows, and five best items.
SELECT counting, user_id,
       row_number() OVER (PARTITION BY counting, user_id ORDER BY score DESC, item_id)::INTEGER
           AS rank,
       item_id, score
FROM (SELECT 'rows' AS counting, user_id, item_id, score FROM stored_scores
      UNION ALL
      SELECT 'pairs', user_id, item_id, max(score) FROM stored_scores GROUP BY user_id, item_id)
QUALIFY rank <= 5
