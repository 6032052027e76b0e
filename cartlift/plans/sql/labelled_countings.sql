-- Truth events joined to the top five recommendations, under both countings.
-- uses: study_events, top_k_per_user
WITH holdout AS (
    SELECT user_id, item_id FROM study_events
    WHERE split = 'holdout' AND user_id IN (SELECT user_id FROM stored_scores)
), reachable AS (
    SELECT * FROM holdout
    WHERE item_id IN (SELECT item_id FROM study_events WHERE split <> 'holdout')
), truth AS (
    SELECT 'rows' AS counting, *, true AS wanted FROM reachable
    UNION ALL SELECT DISTINCT 'pairs', *, true FROM reachable
), recs AS (
    SELECT * FROM top_k_per_user WHERE user_id IN (SELECT user_id FROM holdout)
)
SELECT *, gt AND pr AS tp, pr AND NOT gt AS fp, gt AND NOT pr AS fn
FROM (SELECT counting, user_id, item_id, score, wanted IS NOT NULL AS gt, rank IS NOT NULL AS pr
      FROM truth FULL JOIN recs USING (counting, user_id, item_id))
