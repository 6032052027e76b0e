-- The feature columns, with the item's event count still in place of its rating.
-- uses: transform_events
SELECT "timestamp", user_id, item_id,
       coalesce(CASE WHEN regexp_full_match(available, '[0-9]+')
                     THEN try_cast(available AS INTEGER) END, 0) AS available,
       categoryid, coalesce(parentid, 0) AS parentid, istransaction,
       (isodow("timestamp") - 1)::INTEGER AS day_of_week,
       day("timestamp")::INTEGER AS "day",
       hour("timestamp")::INTEGER AS "hour",
       count(*) OVER (PARTITION BY item_id) AS n,
       target
FROM transform_events
