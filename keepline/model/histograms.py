"""Histogram aggregation for boosting: each task sums its row counts and errors by tree node and bin.

Rows are cached as blocks of byte codes, and concurrent fits share one Spark job. A row's error is the predicted
probability of the wrong class. Errors are fixed-point integers, so sums do not depend on partitioning or row order.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from keepline.model.binning import Binning, as_matrix
from keepline.model.short_tasks import promptly
from keepline.schema import LABEL

# A block's row count is packed into the low bits of its 64-bit error sum, which halves the number of additions.
COUNT_BITS = 16
MAX_BLOCK_ROWS = 2**COUNT_BITS - 1
ERROR_SCALE = 2**31

# Each pass applies the latest trees on the fly, until that costs more than re-caching the margins (log-odds).
TREES_PER_CACHE = 2
TREES_PER_CHECKPOINT = 50

ROOT_NODE = 1

_CHUNK_SCHEMA = "task int, fit long, label long, codes binary"

# Maps each node to (feature slot, last bin of the yes child). Node n has yes child 2n and no child 2n + 1.
Splits = Mapping[int, tuple[int, int]]


class BinnedTree(NamedTuple):
    """A fitted tree. ``leaves`` maps each leaf to its log-odds contribution."""

    splits: Splits
    leaves: Mapping[int, float]


class HistogramRequest(NamedTuple):
    """The splits of a partially built tree, and the frontier ``nodes`` that need histograms."""

    splits: Splits
    nodes: Sequence[int]


class _Block(NamedTuple):
    fit: int
    label: int
    codes: np.ndarray
    margins: np.ndarray


class BinnedRows:
    """Binned training rows and their current margins, selected by one SQL predicate per fit."""

    def __init__(
        self,
        vectors_df: DataFrame,
        predicates: Sequence[str],
        binnings: Sequence[Binning],
        tasks: int,
    ):
        flag_exprs = [
            f"{predicate} AS in_{fit_idx}"
            for fit_idx, predicate in enumerate(predicates)
        ]
        flagged_df = vectors_df.selectExpr("features", LABEL, *flag_exprs)
        chunks_df = flagged_df.mapInArrow(
            partial(_encode_batches, binnings, tasks), _CHUNK_SCHEMA
        )
        self._blocks = _persist_blocks(
            chunks_df.repartitionById(tasks, "task")
            .drop("task")
            .rdd.mapPartitions(_concat_chunks)
        )
        self._binnings = vectors_df.sparkSession.sparkContext.broadcast(binnings)
        self._outdated: list[RDD] = []
        self._newest: list[Sequence[BinnedTree]] = []
        self._rounds = 0

    def sums(self, wanted: Sequence[HistogramRequest]) -> dict[int, np.ndarray]:
        """Return the requested histograms by fit, with axes (node, count or error, class, bins of all features)."""
        histograms = self._blocks.mapPartitions(
            partial(_build_partition_histograms, self._binnings, self._newest, wanted)
        ).reduce(_merge_histograms)
        while self._outdated:
            self._outdated.pop().unpersist()
        return histograms

    def add(self, trees: Sequence[BinnedTree]) -> None:
        """Add each fit's next tree to the margins."""
        self._newest = [*self._newest, trees]
        self._rounds += 1
        if self._rounds % TREES_PER_CACHE == 0:
            self._outdated.append(self._blocks)
            self._blocks = _persist_blocks(
                self._blocks.mapPartitions(
                    partial(_update_partition_margins, self._binnings, self._newest)
                )
            )
            self._newest = []
            if self._rounds % TREES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()

    def close(self) -> None:
        """Unpersist the cached blocks and broadcast binnings to free executor memory."""
        for cached in (*self._outdated, self._blocks, self._binnings):
            cached.unpersist()


def _persist_blocks(blocks: RDD) -> RDD:
    """Persist blocks deserialized. PySpark's default storage level would decompress them on every pass."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _encode_batches(
    binnings: Sequence[Binning], tasks: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = as_matrix(batch["features"], len(binnings[0].sizes))
        labels = batch[LABEL].to_numpy()
        for fit_idx, binning in enumerate(binnings):
            for label in (0, 1):
                if (
                    mask := batch[f"in_{fit_idx}"].to_numpy(zero_copy_only=False)
                    & (labels == label)
                ).any():
                    yield _partition_codes(
                        binning.encode(values[:, mask]),
                        fit_idx,
                        label,
                        len(binnings),
                        tasks,
                    )


def _partition_codes(
    codes: np.ndarray, fit_idx: int, label: int, num_fits: int, tasks: int
) -> pa.RecordBatch:
    """Split a fit's codes over a contiguous range of tasks, so each task returns histograms for only a few fits."""
    num_rows = codes.shape[1]
    task_ids, offsets = np.unique(
        (fit_idx * num_rows + np.arange(num_rows)) * tasks // (num_fits * num_rows),
        return_index=True,
    )
    chunks = [
        pickle.dumps(np.ascontiguousarray(chunk))
        for chunk in np.hsplit(codes, offsets[1:])
    ]
    count = len(chunks)
    return pa.record_batch(
        {
            "task": np.int32(task_ids),
            "fit": [fit_idx] * count,
            "label": [label] * count,
            "codes": chunks,
        }
    )


def _concat_chunks(pieces: Iterable[tuple[int, int, bytes]]) -> Iterator[_Block]:
    buffers = defaultdict(list)
    for fit_idx, label, chunk in pieces:
        buffer = buffers[fit_idx, label]
        buffer.append(pickle.loads(chunk))
        while sum(codes.shape[1] for codes in buffer) > MAX_BLOCK_ROWS:
            block_codes, remainder = np.hsplit(np.hstack(buffer), [MAX_BLOCK_ROWS])
            buffer[:] = [remainder]
            yield _Block(fit_idx, label, block_codes.copy(), np.zeros(MAX_BLOCK_ROWS))
    for (fit_idx, label), buffer in buffers.items():
        codes = np.hstack(buffer)
        yield _Block(fit_idx, label, codes, np.zeros(codes.shape[1]))


def _assign_nodes(
    splits: Splits, nodes: Iterable[int], binning: Binning, codes: np.ndarray
) -> np.ndarray:
    """Return each row's 1-based index into ``nodes``, or 0 if the splits route it to another node."""
    bins = binning.decode(codes, {slot for slot, _ in splits.values()})
    index_by_node = {node: idx for idx, node in enumerate(nodes, start=1)}
    index_type = np.min_scalar_type(-len(index_by_node) - 1).type
    assignments = defaultdict(
        index_type, {node: index_type(idx) for node, idx in index_by_node.items()}
    )
    for node, (slot, last_bin) in sorted(splits.items(), reverse=True):
        yes_indices = assignments[2 * node]
        no_indices = assignments[2 * node + 1]
        assignments[node] = no_indices - (bins[slot] <= last_bin).view(np.int8) * (
            no_indices - yes_indices
        )
        del assignments[2 * node], assignments[2 * node + 1]
    return np.broadcast_to(assignments[ROOT_NODE], codes.shape[1])


def _update_block_margins(
    binnings: Broadcast, rounds: Sequence[Sequence[BinnedTree]], block: _Block
) -> _Block:
    if not rounds:
        return block
    binning = binnings.value[block.fit]
    margins = block.margins
    for splits, leaves in (trees[block.fit] for trees in rounds):
        margins = margins + np.array([0.0, *leaves.values()]).take(
            _assign_nodes(splits, leaves, binning, block.codes)
        )
    return block._replace(margins=margins)


def _update_partition_margins(
    binnings: Broadcast,
    rounds: Sequence[Sequence[BinnedTree]],
    blocks: Iterable[_Block],
) -> Iterator[_Block]:
    return (
        _update_block_margins(binnings, rounds, block) for block in promptly(blocks)
    )


def _build_partition_histograms(
    binnings: Broadcast,
    newest: Sequence[Sequence[BinnedTree]],
    wanted: Sequence[HistogramRequest],
    blocks: Iterable[_Block],
) -> Iterator[dict[int, np.ndarray]]:
    bundled_histograms: dict[tuple[int, int], np.ndarray] = {}
    for block in promptly(blocks):
        binning, (splits, nodes) = binnings.value[block.fit], wanted[block.fit]
        if not nodes:
            continue
        node_indices = None
        if splits:
            node_indices = _assign_nodes(splits, nodes, binning, block.codes)
            row_indices = np.flatnonzero(node_indices > 0)
            block = block._replace(
                codes=block.codes.take(row_indices, axis=1),
                margins=block.margins.take(row_indices),
            )
            node_indices = node_indices.take(row_indices) - 1
        histogram = _build_block_histogram(
            _update_block_margins(binnings, newest, block),
            binning,
            node_indices,
            len(nodes),
        )
        if (block.fit, block.label) not in bundled_histograms:
            bundled_histograms[block.fit, block.label] = np.zeros(
                (2, *histogram.shape), dtype=np.int64
            )
        counts, errors = bundled_histograms[block.fit, block.label]
        counts += histogram & MAX_BLOCK_ROWS
        errors += histogram >> COUNT_BITS
    totals: dict[int, np.ndarray] = {}
    for (fit_idx, label), histogram in bundled_histograms.items():
        _merge_histograms(
            totals,
            {fit_idx: _unbundle_histogram(histogram, binnings.value[fit_idx], label)},
        )
    yield totals


def _build_block_histogram(
    block: _Block, binning: Binning, node_indices: np.ndarray | None, num_nodes: int
) -> np.ndarray:
    """Build a (bundle, node, code) histogram with each row count and error sum packed into one integer."""
    errors = np.exp(block.margins if block.label else -block.margins)
    errors += 1
    packed = np.rint(np.divide(ERROR_SCALE, errors, out=errors), out=errors).astype(
        np.int64
    )
    packed <<= COUNT_BITS
    packed += 1
    histogram = np.zeros(
        (len(block.codes), num_nodes * binning.most_codes), dtype=np.int64
    )
    indices = block.codes
    if num_nodes > 1:
        indices = (
            indices
            + node_indices.astype(np.min_scalar_type(histogram.shape[1]))
            * binning.most_codes
        )
    for bundle_histogram, bundle_indices in zip(histogram, indices):
        np.add.at(bundle_histogram, bundle_indices.astype(np.intp), packed)
    return histogram.reshape(len(histogram), num_nodes, -1)


def _unbundle_histogram(
    bundled_histogram: np.ndarray, binning: Binning, label: int
) -> np.ndarray:
    """Expand one class's bundled histogram into per-feature bins, in the shape returned by ``BinnedRows.sums``."""
    num_nodes = bundled_histogram.shape[2]
    sums_by_slot = {}
    for bundle, bundle_sums in zip(
        binning.bundles, bundled_histogram.transpose(1, 2, 0, 3)
    ):
        shape = binning.shape(bundle)
        bundle_sums = bundle_sums[..., : math.prod(shape)]
        for slot, num_bins in zip(bundle, shape):
            bundle_sums = bundle_sums.reshape(num_nodes, 2, num_bins, -1)
            sums_by_slot[slot], bundle_sums = bundle_sums.sum(axis=3), bundle_sums.sum(
                axis=2
            )
    histogram = np.zeros((num_nodes, 2, 2, sum(binning.sizes)), dtype=np.int64)
    histogram[:, :, label] = np.concatenate(
        [sums_by_slot[slot] for slot in sorted(sums_by_slot)], axis=2
    )
    return histogram


def _merge_histograms(
    totals: dict[int, np.ndarray], more: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    for fit_idx, histogram in more.items():
        totals[fit_idx] = totals.get(fit_idx, 0) + histogram
    return totals
