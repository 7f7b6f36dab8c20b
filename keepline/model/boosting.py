"""Train class-weighted gradient-boosted trees as a node table, and convert MLlib models to the same format.

The algorithm follows MLlib's ``GBTClassifier``: regression trees fitted to the log loss gradient, with no shrinkage
on the first tree. Splits are chosen from histograms that Spark aggregates over all training rows of a fit.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit

from keepline.errors import InvalidInputError
from keepline.model.binning import Binning, choose_binning
from keepline.model.churn_model import INPUTS_COLUMN
from keepline.model.histograms import (
    ERROR_SCALE,
    ROOT_NODE,
    BinnedRows,
    BinnedTree,
    HistogramRequest,
)
from keepline.model.trees import NODE_COLUMNS
from keepline.operators.sampling import FOLDS, SEED, TEST_SHARE
from keepline.schema import KEY, LABEL
from keepline.session import run_concurrently
from keepline.sources.scratch import checkpoint, new_scratch_path, materialize

# Null sentinel. It is below every real value, so a split can isolate nulls and they always go to the yes (left) child.
MISSING = -1e300

# Boosting runs one Spark job per level of every tree. This is the startup overhead of one task,
# expressed as the equivalent number of rows processed.
TASK_START_IN_ROWS = 4_000
MAX_ROWS_PER_TASK = 1_000_000
MIN_FIT_ROWS = 100
MAX_DEPTH = 30
# A gain below this, per unit of weight, is rounding noise.
MIN_GAIN = 1e-24

_NODE_SCHEMA = (
    "node_id long, tree_no int, node_depth int, is_leaf boolean, feature string, threshold double, "
    "yes_id long, no_id long, missing_id long, leaf_value double, gain double, cover double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for model training and evaluation.

    ``max_bins`` limits the candidate thresholds per feature. The default lets trees split at any month
    of tenure. ``min_leaf_rows`` keeps a leaf from overfitting to a few customers, since leaf values
    are not regularised.

    Boosting makes a thousand passes over the data, so it trains on a seeded, stratified sample of at most
    ``max_fit_rows`` rows. Splitting, scoring and evaluation always use all rows.
    ``fit_partitions`` caps the number of tasks per fit, and 0 derives it from the row count. Thresholds
    are sampled per partition, so this setting has a slight effect on the trees.
    """

    trees: int = 200
    max_depth: int = 5
    learning_rate: float = 0.05
    max_bins: int = 128
    min_leaf_rows: int = 20
    seed: int = SEED
    test_share: float = TEST_SHARE
    folds: int = FOLDS
    max_fit_rows: int = 5_000_000
    fit_partitions: int = 0

    def __post_init__(self) -> None:
        if self.max_fit_rows < MIN_FIT_ROWS or self.fit_partitions < 0:
            raise InvalidInputError(
                f"max_fit_rows must be at least {MIN_FIT_ROWS}, and fit_partitions at least 0."
            )
        if self.trees < 1 or self.min_leaf_rows < 1 or self.max_bins < 2:
            raise InvalidInputError(
                "trees and min_leaf_rows must be at least 1, and max_bins at least 2."
            )
        if not (0 <= self.max_depth <= MAX_DEPTH and 0 < self.learning_rate <= 1):
            raise InvalidInputError(
                f"max_depth must be 0 to {MAX_DEPTH}, and learning_rate above 0 and at most 1."
            )

    def partitions_for(self, num_rows: int) -> int:
        """Return the number of partitions for training on ``num_rows`` rows.

        More tasks increase parallelism but add startup overhead to every job, so the optimum scales with the
        square root of the row count. Cluster size is ignored to keep the model reproducible across clusters.
        """
        optimal_partitions = math.isqrt(num_rows // TASK_START_IN_ROWS)
        return self.fit_partitions or max(
            1, optimal_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK)
        )


class FitSpec(NamedTuple):
    """A model to fit on the rows matching the SQL predicate ``chosen``. Non-churners have weight 1."""

    chosen: str
    churner_weight: float


def place_vectors(examples_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and checkpoint the label, ``split``, ``fold`` and null-filled ``inputs`` for training.

    Rows are partitioned and sorted by key, so the trees do not depend on the storage layout of the examples.
    """
    filled_inputs = expr(
        f"transform({INPUTS_COLUMN}, input -> coalesce(input, {MISSING}D))"
    )
    partitioned_df = (
        examples_df.select(KEY, LABEL, "split", "fold", INPUTS_COLUMN)
        .repartition(num_partitions, KEY)
        .sortWithinPartitions(KEY)
    )
    return checkpoint(
        partitioned_df.select(filled_inputs.alias("features"), LABEL, "split", "fold")
    )


def fit_trees(
    vectors_df: DataFrame,
    features: Sequence[str],
    fits: Sequence[FitSpec],
    settings: TrainingSettings,
) -> list[DataFrame]:
    """Train on the output of ``place_vectors`` and return one node table per fit. All fits share their Spark jobs."""
    spark = vectors_df.sparkSession
    binnings = _choose_binnings(vectors_df, len(features), fits, settings)
    num_tasks = min(
        vectors_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    models: list[list[tuple]] = [[] for _ in fits]
    with closing(
        BinnedRows(vectors_df, [fit.chosen for fit in fits], binnings, num_tasks)
    ) as binned_rows:
        for tree_no in range(settings.trees):
            trees = [
                _GrowingTree(tree_no, binning, fit.churner_weight, settings)
                for fit, binning in zip(fits, binnings)
            ]
            while any(tree.wanted for tree in trees):
                for fit_idx, histograms in binned_rows.sums(
                    [HistogramRequest(tree.splits, tree.wanted) for tree in trees]
                ).items():
                    trees[fit_idx].deepen(histograms)
            binned_rows.add([BinnedTree(tree.splits, tree.leaves) for tree in trees])
            for nodes, tree in zip(models, trees):
                nodes.extend(tree.node_rows(features))
    return [
        spark.createDataFrame(
            pa.table([*zip(*nodes)], names=NODE_COLUMNS), _NODE_SCHEMA
        )
        for nodes in models
    ]


def _choose_binnings(
    vectors_df: DataFrame,
    width: int,
    fits: Sequence[FitSpec],
    settings: TrainingSettings,
) -> list[Binning]:
    count_exprs = [
        array(
            [
                expr(f"count_if(({fit.chosen}) AND {LABEL} = {label})")
                for label in (0, 1)
            ]
        )
        for fit in fits
    ]

    def build_binning(fit: FitSpec, counts: list[int]) -> Binning:
        train_df = vectors_df.where(fit.chosen)
        class_sizes = dict(enumerate(counts))
        return choose_binning(
            train_df,
            width,
            class_sizes,
            fit.churner_weight,
            settings.max_bins,
            settings.seed,
        )

    fit_counts = zip(fits, vectors_df.select(count_exprs).first())
    return run_concurrently(
        vectors_df.sparkSession,
        [partial(build_binning, fit, counts) for fit, counts in fit_counts],
    )


class _GrowingTree:
    """A regression tree built level by level from the histograms of its ``wanted`` nodes.

    Only the smaller sibling's histogram is requested. The other is derived by subtracting it from the parent's.
    A row's residual is twice its error, negated for non-churners, which makes it 1 or -1 in the first tree.
    """

    def __init__(
        self,
        number: int,
        binning: Binning,
        churner_weight: float,
        settings: TrainingSettings,
    ):
        self.splits: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, float] = {}
        self.wanted = [ROOT_NODE]
        self._number = number
        self._binning = binning
        self._churner_weight = churner_weight
        self._settings = settings
        self._step = 4 * settings.learning_rate if number else 2.0
        self._slot_of_bin = np.repeat(np.arange(len(binning.sizes)), binning.sizes)
        self._parent_sums: dict[int, np.ndarray] = {}
        self._gains: dict[int, float] = {}
        self._covers: dict[int, float] = {}

    def deepen(self, histograms: np.ndarray) -> None:
        """Grow one level by splitting the requested nodes and their siblings wherever the gain is positive."""
        level = dict(zip(self.wanted, histograms))
        level |= {
            node ^ 1: self._parent_sums.pop(node // 2) - histogram
            for node, histogram in level.items()
            if node != ROOT_NODE
        }
        self.wanted = []
        for node, histogram in level.items():
            self._split(node, histogram)

    def node_rows(self, features: Sequence[str]) -> Iterator[tuple]:
        """Yield a ``NODE_COLUMNS`` tuple per node, with IDs assigned in preorder (node, yes subtree, no subtree)."""
        node_ids = {
            node: (self._number << 32) + idx
            for idx, node in enumerate(sorted(self._covers, key=bin))
        }
        for node, node_id in node_ids.items():
            if node in self.leaves:
                fields = (
                    True,
                    "",
                    0.0,
                    node_id,
                    node_id,
                    node_id,
                    self.leaves[node],
                    0.0,
                )
            else:
                (slot, last_bin), yes_id, no_id = (
                    self.splits[node],
                    node_ids[2 * node],
                    node_ids[2 * node + 1],
                )
                threshold = math.nextafter(
                    self._binning.thresholds[slot][last_bin], math.inf
                )
                fields = (
                    False,
                    features[slot],
                    threshold,
                    yes_id,
                    no_id,
                    yes_id,
                    0.0,
                    self._gains[node],
                )
            yield node_id, self._number, node.bit_length() - 1, *fields, self._covers[
                node
            ]

    def _split(self, node: int, histogram: np.ndarray) -> None:
        """Apply the split that most reduces squared error. Ties go to the first feature, then the lowest threshold."""
        total = histogram[..., : self._binning.sizes[0]].sum(axis=-1, keepdims=True)
        self._add_leaf(node, total[..., 0])
        # Each feature's bins sum to the node total.
        yes_sums = histogram.cumsum(axis=-1) - self._slot_of_bin * total
        num_rows = total[0].sum()
        yes_counts = yes_sums[0].sum(axis=0)
        candidate_bins = np.flatnonzero(
            np.minimum(yes_counts, num_rows - yes_counts)
            >= self._settings.min_leaf_rows
        )
        if node.bit_length() > self._settings.max_depth or not len(candidate_bins):
            return
        yes_sums = yes_sums[..., candidate_bins]
        (yes_cover, yes_mean), (no_cover, no_mean) = self._weigh(yes_sums), self._weigh(
            total - yes_sums
        )
        gains = yes_cover * no_cover / self._covers[node] * (yes_mean - no_mean) ** 2
        best_idx = gains.argmax()
        if gains[best_idx] <= MIN_GAIN * self._covers[node]:
            return
        slot = int(self._slot_of_bin[candidate_bins[best_idx]])
        self.splits[node] = slot, int(candidate_bins[best_idx]) - sum(
            self._binning.sizes[:slot]
        )
        self._gains[node] = float(gains[best_idx])
        del self.leaves[node]
        self._add_leaf(2 * node, yes_sums[..., best_idx])
        self._add_leaf(2 * node + 1, total[..., 0] - yes_sums[..., best_idx])
        if node.bit_length() < self._settings.max_depth:
            self._parent_sums[node] = histogram
            self.wanted.append(
                2 * node + int(2 * yes_counts[candidate_bins[best_idx]] > num_rows)
            )

    def _add_leaf(self, node: int, total: np.ndarray) -> None:
        self._covers[node], mean_residual = self._weigh(total.tolist())
        self.leaves[node] = self._step * mean_residual

    def _weigh(self, sums: np.ndarray | list) -> tuple:
        """Return the cover (total weight) and weighted mean residual from per-class counts and error sums."""
        (non_churners, churners), (non_churner_errors, churner_errors) = sums
        cover = non_churners + self._churner_weight * churners
        return cover, (
            self._churner_weight * churner_errors - non_churner_errors
        ) / cover * (2 / ERROR_SCALE)


def to_node_table(
    spark: SparkSession, model: GBTClassificationModel, features: Sequence[str]
) -> DataFrame:
    """Convert an MLlib model to a node table by saving it and reading back the Parquet data.

    MLlib predicts half the log-odds. Its gain is the variance reduction per unit of weight, computed on
    the labels in the first tree and on gradients at twice that scale in later trees.
    """
    model_path = new_scratch_path(spark, "mllib-model")
    model.write().save(model_path)
    mllib_df = spark.read.parquet(f"{model_path}/data").select(
        col("treeID").alias("tree_no"),
        get(lit(model.treeWeights), "treeID").alias("tree_weight"),
        *[
            f"nodeData.{name}"
            for name in ("id", "leftChild", "rightChild", "prediction", "gain")
        ],
        expr("nodeData.leftChild < 0 AS is_leaf"),
        expr("nodeData.impurityStats[0] AS cover"),
        get(lit(list(features)), "nodeData.split.featureIndex").alias("feature"),
        get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
        lit(0).alias("node_depth"),
    )
    with_depths_df = mllib_df.groupBy("tree_no").applyInPandas(
        _with_depths_and_strict_thresholds, mllib_df.schema
    )

    def build_node_id_sql(id_column: str) -> str:
        return f"shiftleft(bigint(tree_no), 32) + IF(is_leaf, id, {id_column})"

    nodes_df = with_depths_df.selectExpr(
        f"{build_node_id_sql('id')} AS node_id",
        "tree_no",
        "node_depth",
        "is_leaf",
        "IF(is_leaf, '', feature) AS feature",
        "IF(is_leaf, 0D, threshold) AS threshold",
        f"{build_node_id_sql('leftChild')} AS yes_id",
        f"{build_node_id_sql('rightChild')} AS no_id",
        f"{build_node_id_sql('leftChild')} AS missing_id",
        "IF(is_leaf, 2 * tree_weight * prediction, 0D) AS leaf_value",
        "IF(is_leaf, 0D, gain * cover / IF(tree_no = 0, 1, 4)) AS gain",
        "cover",
    )
    return materialize(nodes_df)


def _with_depths_and_strict_thresholds(tree: pd.DataFrame) -> pd.DataFrame:
    """Add node depths and convert ``<=`` thresholds to ``<``. Relies on MLlib numbering parents before children."""
    depths = {0: 0}
    for split in tree[~tree.is_leaf].sort_values("id").itertuples():
        depths[split.leftChild] = depths[split.rightChild] = depths[split.id] + 1
    return tree.assign(
        node_depth=tree.id.map(depths), threshold=np.nextafter(tree.threshold, np.inf)
    )
