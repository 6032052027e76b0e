-- Size and weight of the two classes of the ranker's sample.
-- uses: study_events
WITH users AS (
    SELECT count(*) FILTER (event = 'addtocart') AS carts,
           count(*) FILTER (event <> 'addtocart') AS other_events
    FROM study_events WHERE split = 'labels' GROUP BY user_id
), classes AS (
    SELECT 1 AS target, sum(carts)::BIGINT AS row_count FROM users
    UNION ALL SELECT 0, count(*) FROM users WHERE carts > 0 AND other_events > 0
)
SELECT target, row_count, max(row_count) OVER () / row_count AS weight
FROM classes
WHERE row_count > 0
