-- The feature table from what strictly earlier minutes say about each item.
-- uses: counted_events, property_observations
WITH numbers AS (
    SELECT item_id, property, "timestamp",
           CASE WHEN regexp_full_match(max(value), '[0-9]+') THEN max(value) END AS digits
    FROM property_observations WHERE value IS NOT NULL
    GROUP BY item_id, property, "timestamp"
), counts AS (
    SELECT m."timestamp", item_id, count(*) AS n
    FROM (SELECT DISTINCT "timestamp" FROM counted_events) m
    JOIN counted_events e ON e."timestamp" < m."timestamp"
    GROUP BY m."timestamp", item_id
), extremes AS (
    SELECT "timestamp", min(n) AS low, max(n) AS high FROM counts GROUP BY "timestamp"
), known AS (
    SELECT e.* EXCLUDE (n) REPLACE (coalesce(try_cast(a.digits AS INTEGER), 0) AS available,
                                    coalesce(try_cast(c.digits AS BIGINT), 0) AS categoryid)
    FROM counted_events e
    ASOF LEFT JOIN (FROM numbers WHERE property = 'available') a
        ON a.item_id = e.item_id AND e."timestamp" > a."timestamp"
    ASOF LEFT JOIN (FROM numbers WHERE property = 'categoryid') c
        ON c.item_id = e.item_id AND e."timestamp" > c."timestamp"
)
SELECT "timestamp", user_id, item_id, available, categoryid, coalesce(t.parentid, 0) AS parentid,
       istransaction, day_of_week, "day", "hour",
       coalesce((n - low) / nullif(high - low, 0), 0) AS rating, target,
       coalesce(n, 0) AS rating_count
FROM known
LEFT JOIN category_tree t USING (categoryid)
LEFT JOIN counts USING ("timestamp", item_id)
LEFT JOIN extremes USING ("timestamp")
