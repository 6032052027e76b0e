-- Events and users per hour of the day.
-- uses: clean_events
SELECT hour("timestamp")::INTEGER AS "hour", count(*) AS events, count(DISTINCT user_id) AS users
FROM clean_events
GROUP BY 1
