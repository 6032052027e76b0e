-- The metrics of both models.
-- uses: popular_list_metrics, precision_recall_at_k, recs_coverage, novelty_at_k
SELECT metric, coalesce(popular, 0) AS top_popular, coalesce(personal, 0) AS final_recs
FROM (
    SELECT 'recall_top_popular' AS metric, recall AS popular, NULL AS personal
    FROM popular_list_metrics
    UNION ALL SELECT 'coverage', coverage, (SELECT coverage FROM recs_coverage)
    FROM popular_list_metrics
    UNION ALL SELECT 'precision_5', NULL, precision_5
    FROM precision_recall_at_k WHERE counting = 'rows'
    UNION ALL SELECT 'recall_5', NULL, recall_5 FROM precision_recall_at_k WHERE counting = 'rows'
    UNION ALL SELECT 'novelty_5', NULL, novelty_5 FROM novelty_at_k WHERE counting = 'rows'
)
