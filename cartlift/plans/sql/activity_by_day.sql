-- Events and users per day of the month.
-- uses: clean_events
SELECT day("timestamp")::INTEGER AS "day", count(*) AS events, count(DISTINCT user_id) AS users
FROM clean_events
GROUP BY 1
