-- The feature table of the retraining.
-- uses: counted_events
SELECT * EXCLUDE (n, target),
       coalesce((n - min(n) OVER ()) / nullif(max(n) OVER () - min(n) OVER (), 0), 0) AS rating,
       target
FROM counted_events
