-- Each user's activity in the training period.
-- uses: research_event_features
SELECT user_id,
       (date_diff('minute', min("timestamp"), max("timestamp")) // 1440) / 7 AS item_id_week,
       count(*) AS item_viewed, avg(rating) AS rating_avg,
       coalesce(stddev_samp(rating), 0) AS rating_std
FROM research_event_features
WHERE "timestamp" < TIMESTAMP '2015-09-01'
GROUP BY user_id
