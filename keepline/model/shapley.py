"""Exact Shapley values for boosted trees, computed as a Spark column.

The value function follows Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018): a split on a known feature follows the row's decision path, and any other split
averages both children, weighted by cover.

For a single leaf, the value function is a product with one factor per feature: ``on_path`` (1 if the row
follows the leaf's path at every split on the feature, else 0) when the feature is known, and ``fraction``
(the fraction of cover that follows the path at those splits) when it is not. A feature's Shapley value in a
product game is

    value * (on_path - fraction) * integral over t from 0 to 1 of the other features' factors
                                   t * on_path + (1 - t) * fraction.

The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points.

The values depend only on a row's boolean split outcomes. Trees are divided into branches of at most
eight conditions and every combination of outcomes is precomputed, so tasks only perform table lookups.
"""

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from keepline.model.trees import Ensemble, Tree, as_array_column

MAX_BRANCH_CONDITIONS = 8
# Contributions that cancel out leave rounding noise below this, which must not be reported as a churn driver.
ZERO_TOLERANCE = 1e-14

Path = tuple[tuple[int, int], ...]


class _Branch(NamedTuple):
    """A subset of a tree's leaves and the splits on their paths.

    ``departs`` holds, for each leaf and split, the outcome that leaves the path, or -1 if the split is not on it.
    ``owners`` maps each split to its index in ``slots``, and ``shares`` holds the cover fraction per leaf and slot.
    """

    questions: list[int]
    owners: list[int]
    slots: list[int]
    values: np.ndarray
    departs: np.ndarray
    shares: np.ndarray
    quadrature: tuple[np.ndarray, np.ndarray]

    def contributions(self, outcomes: np.ndarray) -> np.ndarray:
        """Compute each slot's Shapley value for each column of split ``outcomes``."""
        on_path = np.ones((*self.shares.shape, outcomes.shape[1]))
        for split_idx, slot_idx in enumerate(self.owners):
            on_path[:, slot_idx] *= (
                outcomes[split_idx] != self.departs[:, split_idx, None]
            )
        cover_fractions = self.shares[:, :, None]
        deltas = on_path - cover_fractions
        integrals = np.zeros_like(deltas)
        for point, weight in zip(*self.quadrature):
            factors = cover_fractions + point * deltas
            integrals += weight * factors.prod(axis=1, keepdims=True) / factors
        return (self.values[:, None, None] * deltas * integrals).sum(axis=0)


def base_value(ensemble: Ensemble) -> float:
    """Return the expected log-odds when no features are known."""
    return float(
        sum(
            tree.value[leaf] * _cover_fraction(tree, path)
            for tree in ensemble.trees
            for leaf, path in _iter_leaf_paths(tree)
        )
    )


def contributions(ensemble: Ensemble, inputs: Column | str) -> Column:
    """Return an array column of per-feature Shapley values in log-odds. They sum to the margin minus the base value."""
    all_outcomes = (
        np.arange(2**MAX_BRANCH_CONDITIONS) >> np.arange(MAX_BRANCH_CONDITIONS)[:, None]
        & 1
    )
    lookup_tables, deep_branches = [], []
    for tree in ensemble.trees:
        for leaves in _group_leaves(list(_iter_leaf_paths(tree))):
            branch = _build_branch(ensemble, tree, leaves)
            if (num_conditions := len(branch.questions)) <= MAX_BRANCH_CONDITIONS:
                table = branch.contributions(
                    all_outcomes[:num_conditions, : 2**num_conditions]
                )
                lookup_tables.append((branch.questions, branch.slots, table))
            else:
                deep_branches.append(branch)

    @arrow_udf("array<double>")
    def shapley_values(batch: pa.Array) -> pa.Array:
        outcomes = ensemble.answer(batch)
        totals = np.zeros((ensemble.width, len(batch)))
        for conditions, slots, table in lookup_tables:
            bitmask = np.zeros(len(batch), dtype=np.uint8)
            for condition in reversed(conditions):
                bitmask += bitmask + outcomes[condition]
            lookup_indices = bitmask.astype(np.intp)
            for slot, slot_values in zip(slots, table):
                totals[slot] += slot_values.take(lookup_indices)
        for deep_branch in deep_branches:
            totals[deep_branch.slots] += deep_branch.contributions(
                outcomes[deep_branch.questions]
            )
        return as_array_column(np.where(np.abs(totals) < ZERO_TOLERANCE, 0.0, totals))

    return shapley_values(inputs)


def _iter_leaf_paths(
    tree: Tree, node: int = 0, path: Path = ()
) -> Iterator[tuple[int, Path]]:
    """Yield each leaf with its path from the root, as (split, child) pairs."""
    if tree.question[node] < 0:
        yield node, path
        return
    for child in (node + 1, tree.no_child[node]):
        yield from _iter_leaf_paths(tree, child, (*path, (node, child)))


def _cover_fraction(tree: Tree, path: Path) -> float:
    return math.prod(tree.cover[child] / tree.cover[split] for split, child in path)


def _group_leaves(leaves: list[tuple[int, Path]]) -> Iterator[list[tuple[int, Path]]]:
    """Group adjacent leaves, limiting the number of distinct splits per group. A root-only tree yields no groups."""
    group, splits = [], set()
    for leaf, path in leaves:
        path_splits = {split for split, _ in path}
        if group and len(splits | path_splits) > max(
            MAX_BRANCH_CONDITIONS, len(splits)
        ):
            yield group
            group, splits = [], set()
        group.append((leaf, path))
        splits |= path_splits
    if splits:
        yield group


def _build_branch(
    ensemble: Ensemble, tree: Tree, leaves: list[tuple[int, Path]]
) -> _Branch:
    splits = sorted({split for _, path in leaves for split, _ in path})
    conditions = [tree.question[split] for split in splits]
    slots = sorted({ensemble.questions[condition].slot for condition in conditions})
    slot_indices = [
        slots.index(ensemble.questions[condition].slot) for condition in conditions
    ]
    off_path_outcomes = np.full((len(leaves), len(splits)), -1, dtype=np.int8)
    cover_fractions = np.ones((len(leaves), len(slots)))
    for leaf_idx, (_, path) in enumerate(leaves):
        for split, child in path:
            split_idx = splits.index(split)
            off_path_outcomes[leaf_idx, split_idx] = child == tree.no_child[split]
            cover_fractions[leaf_idx, slot_indices[split_idx]] *= (
                tree.cover[child] / tree.cover[split]
            )
    leaf_values = tree.value[[leaf for leaf, _ in leaves]]
    depth = max(len(path) for _, path in leaves)
    return _Branch(
        conditions,
        slot_indices,
        slots,
        leaf_values,
        off_path_outcomes,
        cover_fractions,
        _quadrature(depth - 1),
    )


@cache
def _quadrature(degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Return Gauss-Legendre points and weights that exactly integrate a polynomial of this degree over [0, 1]."""
    points, weights = np.polynomial.legendre.leggauss(degree // 2 + 1)
    return (points + 1) / 2, weights / 2
