"""Training queries avoid redundant scoring and shuffle only the data they return."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from keepline.model import trees
from keepline.model.boosting import TrainingSettings
from keepline.model.training import Experiment
from keepline.queries import tables, training

FEW_TREES = TrainingSettings(trees=3, max_depth=2)


def spy_on_input_row_counts(function_name, spark, monkeypatch):
    row_count = spark.sparkContext.accumulator(0)
    original = getattr(trees, function_name)

    @arrow_udf("array<double>")
    def count_rows(batch: pa.Array) -> pa.Array:
        row_count.add(len(batch))
        return batch

    monkeypatch.setattr(
        trees,
        function_name,
        lambda ensemble, inputs, *args: original(ensemble, count_rows(inputs), *args),
    )
    return row_count


def test_retention_report_scores_each_test_row_once(spark, awkward_tables, monkeypatch):
    scored_count = spy_on_input_row_counts("margin", spark, monkeypatch)
    report = training.retention_report(spark, awkward_tables, FEW_TREES).collect()
    assert scored_count.value == report[0].test_rows


def test_reload_and_score_shuffles_scores_instead_of_request_features(
    spark, awkward_tables
):
    scores_df = training.reload_and_score(spark, awkward_tables, FEW_TREES)
    after_shuffle, before_shuffle = (
        scores_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "sum_of_leaves" in before_shuffle and "sum_of_leaves" not in after_shuffle
    assert "biaya_bulanan" not in after_shuffle


def test_learning_curve_computes_train_loss_without_exploding_rows_by_stage(
    spark, awkward_tables, monkeypatch
):
    experiment = Experiment(
        tables.build_feature_set(spark, awkward_tables).table, FEW_TREES
    )
    nodes = experiment.fit()
    staged_margins = trees.staged_margins(
        trees.read_ensemble(nodes, experiment.features), "inputs", [1, 2, 3]
    )
    train_rows = (
        experiment.examples.filter("split = 'train'")
        .select("churn", staged_margins)
        .collect()
    )
    retained, churned = (
        np.array([margins for churn, margins in train_rows if churn == label])
        for label in (0, 1)
    )
    expected_loss = (
        np.logaddexp(0, retained).mean(axis=0) + np.logaddexp(0, -churned).mean(axis=0)
    ) / 2

    staged_row_count = spy_on_input_row_counts("staged_margins", spark, monkeypatch)
    curve = sorted(experiment.learning_curve(nodes, every=1).collect())
    assert [row.train_loss for row in curve] == pytest.approx(
        list(expected_loss), rel=1e-12
    )
    assert staged_row_count.value == curve[0].test_rows


def test_refresh_scores_all_rows_once_plus_test_split_for_metrics(
    spark, awkward_tables, monkeypatch
):
    scored_count = spy_on_input_row_counts("margin", spark, monkeypatch)
    splits = [
        row.split
        for row in training.refresh_from_exports(
            spark, awkward_tables, FEW_TREES
        ).collect()
    ]
    assert scored_count.value == len(splits) + splits.count("test")
