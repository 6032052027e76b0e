-- The events that the study keeps, in train, labels and holdout.
-- uses: common_items
WITH kept AS (
    SELECT "timestamp" AS millis,
           date_trunc('minute', make_timestamp("timestamp" * 1000)) AS at_minute,
           visitorid AS user_id, itemid AS item_id, event
    FROM visitor_events
    WHERE itemid IN (SELECT item_id FROM common_items)
)
SELECT *, CASE WHEN at_minute < TIMESTAMP '2015-09-01' THEN 'train'
               WHEN at_minute < max(at_minute) OVER () - INTERVAL 3 DAY THEN 'labels'
               ELSE 'holdout' END AS split
FROM kept
