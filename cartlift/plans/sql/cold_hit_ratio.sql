-- Each new user's share of events on popular items.
-- uses: cold_events_vs_popular
SELECT user_id, count(*) AS events, count(*) FILTER (hit) AS hits,
       count(*) FILTER (hit) / count(*) AS hit_ratio
FROM cold_events_vs_popular
GROUP BY user_id
