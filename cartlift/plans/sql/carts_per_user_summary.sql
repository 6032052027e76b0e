-- The distribution of carts per user.
-- uses: carts_per_user
SELECT count(*) AS users, avg(carts) AS mean_carts, stddev_samp(carts) AS std_carts,
       min(carts) AS min_carts, quantile_cont(carts, 0.25) AS q1,
       quantile_cont(carts, 0.5) AS median, quantile_cont(carts, 0.75) AS q3,
       max(carts) AS max_carts
FROM carts_per_user
