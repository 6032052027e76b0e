-- Distinct items per distinct user of the stored scores.
SELECT count(DISTINCT item_id) AS distinct_items, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT item_id) / nullif(count(DISTINCT user_id), 0) AS coverage
FROM stored_scores
