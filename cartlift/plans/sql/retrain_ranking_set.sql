-- Past events of the holdout's users, with features of their non-cart events.
-- uses: encoded_retraining_events
WITH past AS (
    SELECT * EXCLUDE (split) FROM encoded_retraining_events
    WHERE split <> 'holdout'
      AND user_id IN (SELECT user_id FROM encoded_retraining_events WHERE split = 'holdout')
), described AS (
    SELECT user_id, (date_diff('minute', min("timestamp"), max("timestamp")) // 1440) / 7 AS weeks,
           count(*) AS n, avg(rating) AS mean, stddev_samp(rating) AS spread
    FROM past WHERE target = 0 GROUP BY user_id
)
SELECT past.*, coalesce(weeks, 0) AS item_id_week, coalesce(n, 0) AS item_viewed,
       coalesce(mean, 0) AS rating_avg, coalesce(spread, 0) AS rating_std
FROM past LEFT JOIN described d ON d.user_id = past.user_id
