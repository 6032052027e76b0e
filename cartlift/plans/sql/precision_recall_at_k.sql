-- Mean precision and recall of the top five.
-- uses: labelled_countings
WITH users AS (
    SELECT counting, user_id, count(*) FILTER (tp) AS hits, count(*) FILTER (fp) AS alarms,
           count(*) FILTER (fn) AS misses
    FROM labelled_countings GROUP BY counting, user_id
), ratios AS (
    SELECT counting, user_id, coalesce(hits / nullif(hits + alarms, 0), 0) AS p,
           coalesce(hits / nullif(hits + misses, 0), 0) AS r
    FROM users
)
SELECT counting, count(user_id) AS users, avg(p) AS precision_5, avg(r) AS recall_5
FROM (VALUES ('rows'), ('pairs')) t(counting) LEFT JOIN ratios USING (counting)
GROUP BY counting
