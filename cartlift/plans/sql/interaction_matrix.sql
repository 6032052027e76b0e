-- The strength of each pair of user and item in the training period.
-- uses: research_event_features
SELECT user_id, item_id, count(*) * min(rating) AS strength
FROM research_event_features
WHERE "timestamp" < TIMESTAMP '2015-09-01'
GROUP BY user_id, item_id
