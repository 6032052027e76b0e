-- All rows of the four sources, and whether each has a gap in its own columns.
SELECT 'visitor_events' AS table_name, *,
       "timestamp" IS NULL OR visitorid IS NULL OR event IS NULL OR itemid IS NULL
           OR transactionid IS NULL AS has_gap
FROM visitor_events
UNION ALL BY NAME
SELECT *, "timestamp" IS NULL OR itemid IS NULL OR property IS NULL OR value IS NULL AS has_gap
FROM (SELECT 'item_properties_a' AS table_name, * FROM item_properties_a
      UNION ALL SELECT 'item_properties_b', * FROM item_properties_b)
UNION ALL BY NAME
SELECT 'category_tree' AS table_name, *, categoryid IS NULL OR parentid IS NULL AS has_gap
FROM category_tree
