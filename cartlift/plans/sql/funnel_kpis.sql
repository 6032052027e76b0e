-- The business metrics.
-- uses: carts_per_user
WITH totals AS (
    SELECT count(*) FILTER (event = 'view') AS views,
           count(*) FILTER (event = 'addtocart') AS carts,
           count(*) FILTER (event = 'transaction') AS purchases,
           (SELECT count(*) FROM carts_per_user) AS cart_users,
           (SELECT count(DISTINCT visitorid)
            FROM carts_per_user JOIN visitor_events USING (visitorid)
            WHERE event = 'transaction' AND "timestamp" >= first_cart) AS buying_cart_users
    FROM visitor_events
)
SELECT views, carts, purchases, carts / nullif(views, 0) AS conversion, cart_users,
       buying_cart_users, buying_cart_users / nullif(cart_users, 0) AS purchase_frequency
FROM totals
