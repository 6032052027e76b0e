-- Recall and coverage of the popular list.
-- uses: cold_hit_ratio
SELECT count(*) AS cold_users, count(*) FILTER (hits = 0) / nullif(count(*), 0) AS no_hit_share,
       avg(hit_ratio) FILTER (hits > 0) AS coverage, avg(hit_ratio) AS recall
FROM cold_hit_ratio
