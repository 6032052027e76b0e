-- The first feature row of the ten best-rated items, overall and among carts.
-- uses: research_event_features
WITH first_rows AS (
    SELECT * FROM (SELECT 'all' AS scope, * FROM research_event_features
                   UNION ALL SELECT 'carts', * FROM research_event_features WHERE target = 1)
    QUALIFY row_number() OVER (PARTITION BY scope, item_id
                               ORDER BY "timestamp", user_id, target, istransaction) = 1
)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY rating DESC, item_id)::INTEGER AS rank,
       * EXCLUDE (scope)
FROM first_rows
QUALIFY rank <= 10
