"""Tests for retraining: model promotion and handling of the previous model."""

from pathlib import Path

import numpy as np
import pytest

from keepline.model.boosting import TrainingSettings
from keepline.plans.ingest import store_customers
from keepline.queries import tables
from keepline.queries.preparation_sql import MERGE_NEW_EXPORTS
from keepline.queries.scoring_sql import SCORE_CUSTOMER_BASE
from keepline.queries.training import retrain_and_promote
from keepline.schema import KEY
from tests.comparing import assert_same_rows, run_sql

STUMP = TrainingSettings(trees=1, max_depth=1)
FEW_TREES = TrainingSettings(trees=4, max_depth=3)


def pairwise_auc(rows, score_col):
    positive_scores, negative_scores = (
        np.array([row[score_col] for row in rows if row.churn == label])
        for label in (1, 0)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_worse_model_is_evaluated_on_merged_customers_and_not_promoted(
    spark, small_tables
):
    scores_df = retrain_and_promote(spark, small_tables, STUMP)
    cte_sql = f"WITH merged AS ({MERGE_NEW_EXPORTS}), subscribers AS (SELECT 1 AS ingest_seq, * FROM merged)"
    columns = "customer_id, origin, churn, churn_probability AS stored_probability, churn_probability, risk_segment"
    join_sql = f"merged JOIN ({SCORE_CUSTOMER_BASE}) USING ({KEY})"
    expected = run_sql(f"{cte_sql} SELECT {columns} FROM {join_sql}", small_tables)
    assert_same_rows(scores_df.select(expected.column_names), expected)

    rows = scores_df.collect()
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) == -(-sum(row.churn in (0, 1) for row in rows) // 5)
    assert all(
        (row.split == "unlabelled") == (row.churn not in (0, 1))
        and 0 < row.new_probability < 1
        for row in rows
    )
    ((stored_auc, new_auc, promoted),) = {
        (row.stored_auc, row.new_auc, row.promoted) for row in rows
    }
    assert stored_auc == pytest.approx(pairwise_auc(test_rows, "stored_probability"))
    assert new_auc == pytest.approx(pairwise_auc(test_rows, "new_probability"))
    assert new_auc < stored_auc and promoted is False
