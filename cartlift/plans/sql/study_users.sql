-- Each user's number of kept events in and after the training period.
-- uses: study_events
SELECT user_id, count(*) FILTER (split = 'train') AS train,
       count(*) FILTER (split <> 'train') AS test
FROM study_events
GROUP BY user_id
