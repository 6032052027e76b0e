-- Past events of the holdout's users, with features of their whole history.
-- uses: split_and_encode
WITH marked AS (
    SELECT *, split = 'test' AND "timestamp" >= max("timestamp") OVER () - INTERVAL 3 DAY AS held
    FROM split_and_encode
)
SELECT * EXCLUDE (split, held),
       (date_diff('minute', min("timestamp") OVER own, max("timestamp") OVER own) // 1440) / 7
           AS item_id_week,
       count(*) OVER own AS item_viewed,
       avg(rating) OVER own AS rating_avg,
       coalesce(stddev_samp(rating) OVER own, 0) AS rating_std
FROM marked
WHERE NOT held AND user_id IN (SELECT user_id FROM marked WHERE held)
WINDOW own AS (PARTITION BY user_id)
