-- The size of each split of the retraining.
-- uses: encoded_retraining_events
SELECT split, count(*) AS events, count(DISTINCT user_id) AS users, sum(target)::BIGINT AS carts,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM encoded_retraining_events
GROUP BY split
