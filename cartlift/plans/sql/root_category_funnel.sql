-- The funnel per top-level category.
-- uses: item_states
WITH RECURSIVE rooted(category, root) AS (
    SELECT categoryid, categoryid FROM category_tree WHERE parentid IS NULL
    UNION ALL
    SELECT categoryid, root FROM category_tree JOIN rooted ON parentid = category
)
SELECT *, carts / nullif(views, 0) AS conversion
FROM (
    SELECT coalesce(root, -1) AS root_id,
           count(*) FILTER (event = 'view') AS views,
           count(*) FILTER (event = 'addtocart') AS carts,
           count(*) FILTER (event = 'transaction') AS purchases
    FROM visitor_events LEFT JOIN item_states ON item_id = itemid LEFT JOIN rooted USING (category)
    GROUP BY 1
)
