-- The share of carts overall and in each split of the study.
-- uses: study_events
SELECT scope, (event = 'addtocart')::INTEGER AS target, count(*) AS events,
       count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM (SELECT 'all' AS scope, event FROM visitor_events
      UNION ALL SELECT split, event FROM study_events)
GROUP BY scope, target
