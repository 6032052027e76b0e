-- Users per number of carts.
-- uses: carts_per_user
SELECT carts, count(*) AS users FROM carts_per_user GROUP BY carts
