-- The differences between each event's final features and those known at its time.
-- uses: encoded_retraining_events, point_in_time_features
SELECT split, target, count(*) AS events,
       count(*) FILTER (e.available <> p.available) AS available_differs,
       count(*) FILTER (e.categoryid <> p.categoryid) AS categoryid_differs,
       count(*) FILTER (e.parentid <> p.parentid) AS parentid_differs,
       avg(abs(e.rating - p.rating)) AS rating_gap
FROM encoded_retraining_events e
JOIN (SELECT DISTINCT "timestamp", item_id, available, categoryid, parentid, rating
      FROM point_in_time_features) p USING ("timestamp", item_id)
GROUP BY split, target
