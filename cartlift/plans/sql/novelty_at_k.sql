-- The mean unseen share of the first five entries.
-- uses: flag_seen_items
WITH entries AS (
    SELECT 'rows' AS counting, user_id, item_id, score, viewed,
           unnest(range(greatest(times_seen, 1)))
    FROM flag_seen_items
    UNION ALL
    SELECT 'pairs', user_id, item_id, max(score), viewed, 0
    FROM flag_seen_items GROUP BY user_id, item_id, viewed
), first_five AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY counting, user_id ORDER BY score DESC, item_id) <= 5
), users AS (
    SELECT counting, user_id, 1 - avg(viewed::INTEGER) AS novelty
    FROM first_five GROUP BY counting, user_id
)
SELECT counting, count(user_id) AS users, avg(novelty) AS novelty_5
FROM (VALUES ('rows'), ('pairs')) t(counting) LEFT JOIN users USING (counting)
GROUP BY counting
