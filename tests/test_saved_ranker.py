"""Tests for evaluating a saved ranker and scoring new batches with it."""

import math
from cartlift.operators.score_quality import score_quality
from tests.support import assert_rows, rows_of

SCORED_SCHEMA = "target int, score double"


def test_score_quality_matches_hand_computed_values_with_ties(spark):
    rows = [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.5), (0, 0.25), (1, 0.0)]
    report_df = score_quality(spark.createDataFrame(rows, SCORED_SCHEMA), min_rows=3)
    # AUC: the three positives outrank 3, 1 + 2 / 2 and 0 of the three negatives (ties count half).
    log_loss = -(3 * math.log(0.5) + math.log(0.75) + math.log(1e-15)) / 6
    overall = (6, 3, 5 / 9, log_loss, (1 + 0.25 + 0.5) / 6, False)
    bins = {
        0: (1, 1, 0.0, 1.0),
        2: (1, 0, 0.25, 0.0),
        5: (3, 1, 0.5, 1 / 3),
        9: (1, 1, 1.0, 1.0),
    }
    assert_rows(
        report_df, [(n, *bins.get(n, (0, 0, None, None)), *overall) for n in range(10)]
    )


def test_score_quality_handles_empty_input_and_no_positives(spark):
    empty_report_df = score_quality(spark.createDataFrame([], SCORED_SCHEMA))
    assert_rows(
        empty_report_df,
        [(n, 0, 0, None, None, 0, 0, None, None, None, None) for n in range(10)],
    )
    no_positives = score_quality(
        spark.createDataFrame([(0, 0.0)], SCORED_SCHEMA)
    ).first()
    assert (no_positives.auc, no_positives.log_loss, no_positives.accepted) == (
        None,
        0,
        None,
    )
