-- Requests answered from a personal list and from the popular one.
WITH answered AS (
    SELECT request_id,
           if(user_id IN (SELECT user_id FROM stored_scores), 'personal', 'default') AS source
    FROM request_log
    WHERE user_id IS NOT NULL AND endpoint IN ('/recommendations', '/recommendations_offline')
)
SELECT source, count(request_id) AS requests
FROM (VALUES ('personal'), ('default')) t(source) LEFT JOIN answered USING (source)
GROUP BY source
