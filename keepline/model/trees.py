"""Load boosted trees from a node table and score them as Spark column expressions.

The node table is the only model format: it is used both for models imported from other tools and
for models trained here. A split routes values below ``threshold`` to ``yes_id``, nulls to
``missing_id`` and all others to ``no_id``. A row's log-odds is the sum of the leaf values it reaches.

Thousands of splits are too many for Spark code generation, so evaluation is vectorized over Arrow batches.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, exp, expr, negative

from keepline.errors import InvalidInputError, require_columns

NODE_COLUMNS = (
    "node_id",
    "tree_no",
    "node_depth",
    "is_leaf",
    "feature",
    "threshold",
    "yes_id",
    "no_id",
    "missing_id",
    "leaf_value",
    "gain",
    "cover",
)

# Every task holds the whole model in memory. The default model has at most 12,600 nodes.
MAX_NODES = 1_000_000


class SplitCondition(NamedTuple):
    """Tests whether the feature at index ``slot`` is below ``threshold``. Nulls evaluate to ``if_missing``."""

    slot: int
    threshold: float
    if_missing: bool


class Tree(NamedTuple):
    """A tree stored as parallel per-node arrays in preorder, yes subtree first. Node 0 is the root.

    The yes child of a split is therefore the next node. ``question`` is the split condition index, or -1 at a leaf.
    """

    question: list[int]
    no_child: list[int]
    cover: list[float]
    value: np.ndarray


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble over ``width`` features. Split conditions are deduplicated, so each is evaluated once."""

    width: int
    questions: list[SplitCondition]
    trees: list[Tree]

    def answer(self, inputs: pa.Array) -> np.ndarray:
        """Evaluate all split conditions and return a 0/1 matrix of shape (conditions, input rows)."""
        values = (
            inputs.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.width)
            .T.copy()
        )
        masks = np.empty((len(self.questions), len(inputs)), dtype=bool)
        for mask, (feature_index, threshold, if_missing) in zip(masks, self.questions):
            mask[:] = (
                ~(values[feature_index] >= threshold)
                if if_missing
                else values[feature_index] < threshold
            )
        return masks.view(np.uint8)

    def running_margins(self, answers: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative log-odds before the first tree and after each tree."""
        total = np.zeros(answers.shape[1])
        yield total
        for tree in self.trees:
            total = total + tree.value.take(
                _predict_leaf(
                    tree, 0, answers, np.min_scalar_type(len(tree.value)).type
                )
            )
            yield total


def _predict_leaf(
    tree: Tree, node: int, answers: np.ndarray, number: type
) -> np.ndarray:
    """Return each row's leaf index, using small-integer arithmetic to avoid per-row branching."""
    if tree.question[node] < 0:
        return number(node)
    yes_leaf = _predict_leaf(tree, node + 1, answers, number)
    no_leaf = _predict_leaf(tree, tree.no_child[node], answers, number)
    return no_leaf - answers[tree.question[node]] * (no_leaf - yes_leaf)


def read_ensemble(nodes: DataFrame, features: Sequence[str]) -> Ensemble:
    """Load an ensemble from a node table. Every split must reference one of ``features``."""
    require_columns(nodes, NODE_COLUMNS, "the model's nodes")
    rows = nodes.select(*NODE_COLUMNS).limit(MAX_NODES + 1).toArrow().to_pylist()
    if len(rows) > MAX_NODES:
        raise InvalidInputError(
            f"The model has more than {MAX_NODES} nodes, too many to hold in every task."
        )
    feature_ids = {name: index for index, name in enumerate(features)}
    if unknown := sorted(
        {row["feature"] for row in rows if not row["is_leaf"]} - set(feature_ids)
    ):
        raise InvalidInputError(
            f"The model splits on features that have no input: {', '.join(unknown)}"
        )

    by_id = {row["node_id"]: row for row in rows}
    condition_ids: dict[SplitCondition, int] = {}

    def preorder(row: dict) -> list[dict]:
        return (
            [row]
            if row["is_leaf"]
            else [row, *preorder(by_id[row["yes_id"]]), *preorder(by_id[row["no_id"]])]
        )

    def register_condition(row: dict) -> int:
        condition = SplitCondition(
            feature_ids[row["feature"]],
            row["threshold"],
            row["missing_id"] == row["yes_id"],
        )
        return condition_ids.setdefault(condition, len(condition_ids))

    trees = []
    for root in sorted(
        (row for row in rows if row["node_depth"] == 0), key=lambda row: row["tree_no"]
    ):
        tree_nodes = preorder(root)
        node_indices = {row["node_id"]: index for index, row in enumerate(tree_nodes)}
        trees.append(
            Tree(
                question=[
                    -1 if row["is_leaf"] else register_condition(row)
                    for row in tree_nodes
                ],
                no_child=[
                    -1 if row["is_leaf"] else node_indices[row["no_id"]]
                    for row in tree_nodes
                ],
                cover=[row["cover"] for row in tree_nodes],
                value=np.array([row["leaf_value"] for row in tree_nodes]),
            )
        )
    return Ensemble(len(features), list(condition_ids), trees)


def margin(ensemble: Ensemble, inputs: Column | str) -> Column:
    """Return the log-odds of churn for an array column of model inputs."""

    @arrow_udf("double")
    def predict_margin(batch: pa.Array) -> pa.Array:
        (total,) = deque(ensemble.running_margins(ensemble.answer(batch)), maxlen=1)
        return pa.array(total)

    return predict_margin(inputs)


def staged_margins(
    ensemble: Ensemble, inputs: Column | str, stages: Sequence[int]
) -> Column:
    """Return an array of the log-odds from the first n trees, for each n in ``stages`` (ascending)."""

    @arrow_udf("array<double>")
    def predict_staged_margins(batch: pa.Array) -> pa.Array:
        margins = enumerate(ensemble.running_margins(ensemble.answer(batch)))
        return as_array_column(np.stack([total for n, total in margins if n in stages]))

    return predict_staged_margins(inputs)


def staged_losses(
    ensemble: Ensemble, examples_df: DataFrame, stages: Sequence[int]
) -> DataFrame:
    """Compute the weighted mean log ``loss`` of the first n trees, for each n in ``stages`` (ascending).

    ``stage`` is the index of n in ``stages``. ``examples_df`` has three columns: inputs, label and weight.
    Losses are summed per batch during scoring to avoid exploding to one row per example and stage.
    """

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, weights = (
                np.where(batch[1].to_numpy() == 1, -1.0, 1.0),
                batch[2].to_numpy(),
            )
            margins = enumerate(ensemble.running_margins(ensemble.answer(batch[0])))
            sums = [
                (weights * np.log1p(np.exp(signs * total))).sum()
                for n, total in margins
                if n in stages
            ]
            yield pa.record_batch(
                {
                    "stage": range(len(sums)),
                    "loss": sums,
                    "weight": [weights.sum()] * len(sums),
                }
            )

    batch_losses_df = examples_df.mapInArrow(
        sum_batch_losses, "stage long, loss double, weight double"
    )
    return batch_losses_df.groupBy(expr("int(stage) AS stage")).agg(
        expr("sum(loss) / sum(weight) AS loss")
    )


def as_array_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per matrix column."""
    list_size, num_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * list_size, matrix.T.ravel()
    )


def probability(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1.0 / (1.0 + exp(negative(log_odds)))
