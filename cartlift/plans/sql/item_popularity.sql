-- Distinct users and rating of every item of the training period.
-- uses: research_event_features
SELECT item_id, count(DISTINCT user_id) AS users, min(rating) AS avg_rating
FROM research_event_features
WHERE "timestamp" < TIMESTAMP '2015-09-01'
GROUP BY item_id
