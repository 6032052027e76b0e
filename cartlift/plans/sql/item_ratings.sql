-- Event count and rating of every known item.
-- uses: event_features
SELECT item_id, count(*) AS rating_count, min(rating) AS rating FROM event_features GROUP BY item_id
