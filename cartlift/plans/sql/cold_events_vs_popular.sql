-- The events of new users, and whether their item is popular.
-- uses: study_events, cold_users, top_popular
SELECT at_minute AS "timestamp", user_id, event, item_id,
       item_id IN (SELECT item_id FROM top_popular) AS hit
FROM study_events SEMI JOIN cold_users USING (user_id)
