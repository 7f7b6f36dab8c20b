"""Tests for histogram-based gradient boosting: trees match MLlib's, and the Spark job count does not grow per fit."""

import random
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr, lit

from keepline.errors import InvalidInputError
from keepline.model.binning import Binning
from keepline.model.boosting import (
    FitSpec,
    TrainingSettings,
    fit_trees,
    to_node_table,
    place_vectors,
)
from keepline.model.histograms import MAX_BLOCK_ROWS, TREES_PER_CHECKPOINT
from keepline.model.training import Experiment
from keepline.schema import KEY, LABEL
from tests.made_up import frame

ALL_ROWS_FIT = FitSpec("true", 2.7183)


def examples(spark, num_rows):
    """Generate training data with nulls, zeros, high- and low-cardinality features, and a constant feature."""
    rng, rows = random.Random(4), []
    for i in range(num_rows):
        a = rng.choice([None, 0.0, rng.gauss(0, 9), rng.gauss(0, 9)])
        b = rng.random()
        c = rng.randrange(3)
        d = rng.randrange(7)
        churned = (
            rng.random() < 0.05 + 0.2 * (a is None or a > 4) + 0.2 * b * c + 0.03 * d
        )
        rows.append(
            {KEY: str(i), LABEL: int(churned), "fold": i % 3, "inputs": [a, b, c, d, 5]}
        )
    column_types = {KEY: "string", LABEL: "int", "fold": "int", "inputs": "doubles"}
    return frame(spark, rows, column_types).withColumn("split", lit("train"))


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize(
    "count, bins",
    [(3_000, 300), (18_000, 32)],
    ids=["cuts from all rows", "cuts from a draw"],
)
def test_jointly_fitted_models_match_mllib(spark, count, bins):
    vectors_df = place_vectors(examples(spark, count), 3)
    fit_specs = [ALL_ROWS_FIT, FitSpec("fold != 1", 1.4142)]
    node_tables = fit_trees(
        vectors_df,
        "abcde",
        fit_specs,
        TrainingSettings(trees=6, max_depth=4, max_bins=bins),
    )
    classifier = GBTClassifier(
        labelCol=LABEL,
        weightCol="w",
        maxIter=6,
        maxDepth=4,
        stepSize=0.05,
        maxBins=bins,
        minInstancesPerNode=20,
    ).setSeed(42)
    for spec, nodes_df in zip(fit_specs, node_tables):
        weight = expr(f"IF({LABEL} = 1, {spec.churner_weight}D, 1D)")
        train_df = vectors_df.filter(spec.chosen).withColumns(
            {"features": array_to_vector("features"), "w": weight}
        )
        expected_df = to_node_table(spark, classifier.fit(train_df), "abcde")
        assert nodes_df.dtypes == expected_df.dtypes
        for actual, expected in zip(
            sorted(nodes_df.collect()), sorted(expected_df.collect()), strict=True
        ):
            assert actual[:9] == expected[:9]
            assert actual[9:] == pytest.approx(expected[9:], rel=1e-7, abs=1e-9)


def test_extra_folds_add_no_data_passes(spark):
    df = examples(spark, 1_500).selectExpr(
        KEY, LABEL, "inputs[0] AS a", "inputs[1] AS b", "inputs[2] AS c"
    )
    settings = TrainingSettings(trees=10, max_depth=3)
    two_fold, five_fold = (
        Experiment(df, replace(settings, folds=folds), "abc") for folds in (2, 5)
    )
    two_fold_jobs = count_jobs(spark, two_fold.cross_validate)
    five_fold_jobs = count_jobs(spark, five_fold.cross_validate)
    assert (
        five_fold_jobs - two_fold_jobs
        < settings.trees * settings.max_depth
        < two_fold_jobs
    )


def test_multi_block_fit_uses_all_rows_regardless_of_partitioning(spark):
    num_rows = 3 * MAX_BLOCK_ROWS
    exprs = (
        "array(double(id % 7 + 1), double(id % 5 + 1)) AS features",
        f"int(id % 7 * (id % 11) > 30) AS {LABEL}",
    )
    settings = TrainingSettings(trees=3, max_depth=2)
    single_partition_df, multi_partition_df = (
        fit_trees(
            spark.range(num_rows, numPartitions=n).selectExpr(*exprs),
            "ab",
            [FitSpec("true", 1.0)],
            settings,
        )[0]
        for n in (1, 5)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())
    assert [
        root.cover for root in single_partition_df.filter("node_depth = 0").collect()
    ] == [num_rows] * 3


def test_fit_continues_after_checkpoint(spark):
    vectors_df = place_vectors(examples(spark, 50).withColumn(LABEL, lit(1)), 2)
    (nodes_df,) = fit_trees(
        vectors_df,
        "abcde",
        [ALL_ROWS_FIT],
        TrainingSettings(trees=TREES_PER_CHECKPOINT + 3),
    )
    expected = [2.0]
    while len(expected) < TREES_PER_CHECKPOINT + 3:
        expected.append(0.05 * 8 / (1 + np.exp(sum(expected))))
    assert [node.leaf_value for node in sorted(nodes_df.collect())] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("sizes", [(256, 1, 2, 128, 3, 5, 17), (300, 2, 1), (1,)])
def test_bin_encoding_round_trip(sizes):
    binning = Binning([np.arange(size - 1) + 0.5 for size in sizes])
    values = np.array([np.arange(1_000) % size for size in sizes])
    bins = binning.decode(binning.encode(values))
    np.testing.assert_array_equal([bins[i] for i in range(len(sizes))], values)


@pytest.mark.parametrize(
    "name", ["trees", "max_depth", "learning_rate", "max_bins", "min_leaf_rows"]
)
def test_rejects_invalid_training_settings(name):
    with pytest.raises(InvalidInputError, match=name):
        TrainingSettings(**{name: -1})
