-- Events and users per day of the week.
-- uses: clean_events
SELECT (isodow("timestamp") - 1)::INTEGER AS day_of_week,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM clean_events
GROUP BY 1
