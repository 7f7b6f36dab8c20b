"""Exact substring deduplication: remove every window that repeats in a corpus, using searches of bounded size.

A text is a sequence of units (words or bytes), and a window is a fixed number of consecutive units. A window's
anchor is its minimizer, the n-gram with the smallest hash (Schleimer et al., "Winnowing", 2003). Identical windows
have the same anchor, and adjacent windows usually share one, so there are few anchors.

1. Count the anchors. Text whose anchor occurs only once cannot be a duplicate and is pruned from the search.
2. Partition the remaining text into blocks by anchor, and search each block for duplicates.
3. Salt hot anchors, those with too much text, across several blocks. Each block emits one copy of its distinct
   windows, which go through the same steps with longer anchors until no hot anchors remain.

Hashes are only used for partitioning. Duplicates are detected by comparing the text itself.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.errors import InvalidInputError
from keepline.llm.arrays import (
    to_record_batch,
    merge_ranges,
    find_run_starts,
    sliding_minimum,
    find_true_ranges,
    values_of,
    rebatch_by_key,
    window_hashes,
)
from keepline.llm.documents import ROW_KEY_COLUMNS, row_key, text_bytes
from keepline.sources.scratch import materialize, materialize_and_count, shuffle_cleanup

# Long texts are anchored and partitioned in segments of this many windows.
SEGMENT_SIZE = 2**13
# An anchor is a hot key (flagged ``crowded``) when its total text exceeds this many window lengths.
HOT_KEY_THRESHOLD = 128
SEARCHED_BYTES = 2**19

_POSITION_FIELDS = [
    ("row_id", pa.int64()),
    ("row_digest", pa.int64()),
    ("offset", pa.int64()),
]
_RUN_FIELDS = [("start", pa.int32()), ("length", pa.int32())]
_RUN_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, *_RUN_FIELDS, ("anchor", pa.int64()), ("uses", pa.int32())]
)
_PIECE_SCHEMA = pa.schema(
    [
        *_POSITION_FIELDS,
        ("data", pa.binary()),
        ("block", pa.int64()),
        ("crowded", pa.bool_()),
    ]
)
_FINDING_SCHEMA = pa.schema(
    [*_POSITION_FIELDS, ("end", pa.int64()), ("data", pa.binary())]
)
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_REMOVAL_SCHEMA = pa.schema(
    [
        ("n_units", pa.int64()),
        ("n_removed", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("kept", pa.binary()),
    ]
)

# A search function takes a block's pieces, as sequences of units, and the window size. It returns two boolean masks
# over the windows, in piece order: whether the window occurs more than once in the block, and whether it is a
# redundant copy. In each group of identical windows, all but one are redundant.
SearchFn = Callable[[list[Sequence], int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class UnitCodec:
    """Functions to split bytes into units, join units back into bytes, and encode units as integers for hashing."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    codes: Callable[[Sequence], np.ndarray]


BYTES = UnitCodec(bytes, bytes, b"", lambda data: np.frombuffer(data, np.uint8))
WORDS = UnitCodec(
    bytes.split,
    b" ".join,
    b" ",
    lambda words: np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64),
)


def remove_repeats(
    docs: DataFrame,
    codec: UnitCodec,
    window_size: int,
    search: SearchFn,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_units``, ``n_removed``, maximal removed ``spans`` and ``kept`` bytes."""
    if window_size < 1 or hot_key_threshold < 4:
        raise InvalidInputError(
            "A window needs at least 1 unit, and a crowd at least 4 windows."
        )
    texts = docs.select("doc_id", *row_key(), text_bytes().alias("data"))
    fragments = texts.select(
        *ROW_KEY_COLUMNS, lit(0).cast("long").alias("offset"), "data"
    )
    pass_results = []
    with shuffle_cleanup(docs.sparkSession):
        for depth in count():
            findings, n_pending = _find_repeated_spans(
                fragments, _Level(codec, window_size, search, hot_key_threshold, depth)
            )
            pass_results.append(findings)
            if not n_pending:
                break
            fragments = findings.where("data IS NOT NULL").select(fragments.columns)
    spans = (
        reduce(DataFrame.union, pass_results)
        .where("end IS NOT NULL")
        .groupBy(ROW_KEY_COLUMNS)
    )
    spans = spans.agg(collect_set(array("offset", "end")).alias("spans"))

    @arrow_udf(from_arrow_schema(_REMOVAL_SCHEMA))
    def remove_spans_udf(data: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [
            _remove_spans(codec, text, row_spans or [])
            for text, row_spans in zip(values_of(data), spans.to_pylist())
        ]
        return pa.array(rows, pa.struct(_REMOVAL_SCHEMA))

    deduplicated = texts.join(spans, ROW_KEY_COLUMNS, "left").select(
        "doc_id", remove_spans_udf("data", "spans").alias("removal")
    )
    return deduplicated.select("doc_id", "removal.*")


def _find_repeated_spans(
    fragments: DataFrame, level: "_Level"
) -> tuple[DataFrame, int]:
    """Run one pass. Return repeated spans (``end`` set) and pending fragments (``data`` set), plus the pending count."""
    position_columns = [*ROW_KEY_COLUMNS, "offset"]
    runs = materialize(
        fragments.mapInArrow(level.anchor_runs, from_arrow_schema(_RUN_SCHEMA))
    )
    runs = runs.withColumn(
        "segment", F.hash("row_digest", "offset", expr(f"start div {SEGMENT_SIZE}"))
    )
    load_factor = F.sum(col("length") + (level.window - 1)) / (
        level.crowd * level.window
    )
    n_salts = (
        F.pow(2, ceil(log2(greatest(load_factor, lit(1))))).cast("long").alias("shares")
    )
    # Co-locate anchors with the same first and last segment so a duplicated passage stays in one piece. Keying on the
    # first segment alone would cause skew: all anchors of a near-duplicate group would land in one member's block.
    partition_key = xxhash64(F.min("segment"), F.max("segment")).alias("home")
    anchors = runs.groupBy("anchor").agg(
        F.sum("uses").alias("all_uses"), partition_key, n_salts
    )
    # Both sides of this join are materialized, so Spark can split the skewed partition of a hot anchor.
    candidate_runs = runs.join(
        materialize(anchors.where("all_uses > 1").drop("all_uses")), "anchor"
    )
    block = xxhash64("home", "shares", pmod("segment", "shares")).alias("block")
    route = struct(block, expr("shares > 1 AS crowded"), "start", "length")
    routes = candidate_runs.groupBy(position_columns).agg(
        collect_set(route).alias("routes")
    )

    pieces = fragments.join(routes, position_columns).mapInArrow(
        level.cut_pieces, from_arrow_schema(_PIECE_SCHEMA)
    )
    blocks = pieces.repartition("block").sortWithinPartitions(
        "block", *position_columns
    )
    findings = blocks.mapInArrow(
        level.search_blocks, from_arrow_schema(_FINDING_SCHEMA)
    )
    return materialize_and_count(findings, "int(data IS NOT NULL)")


def _remove_spans(codec: UnitCodec, data: bytes, spans: list[list[int]]) -> tuple:
    sequence, spans = codec.split(data), merge_ranges(spans)
    bounds = [0, *(bound for span in spans for bound in span), len(sequence)]
    kept_parts = (
        codec.join(sequence[start:end])
        for start, end in zip(bounds[::2], bounds[1::2])
        if start < end
    )
    return (
        len(sequence),
        sum(end - start for start, end in spans),
        spans,
        codec.separator.join(kept_parts),
    )


@dataclass(frozen=True)
class _Level:
    """Executor-side steps of one pass over text fragments, each with a row key, an ``offset`` in units and ``data``."""

    units: UnitCodec
    window: int
    search: SearchFn
    crowd: int
    depth: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor n-grams per window.

        The n-grams start at a third of the window, long enough to avoid common phrases, and grow to the full window.
        """
        n_initial = self.window - self.window // 3
        return (n_initial, math.isqrt(n_initial), 1)[min(self.depth, 2)]

    def anchor_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit one row per run of windows with the same anchor, with the anchor's occurrence count in that run."""
        for batch in batches:
            row_indices, segment_runs = [], []
            for row_index, data in enumerate(values_of(batch["data"])):
                sequence = self.units.split(data)
                for start in range(0, len(sequence) - self.window + 1, SEGMENT_SIZE):
                    row_indices.append(row_index)
                    segment_runs.append(
                        self._runs(
                            sequence[start : start + SEGMENT_SIZE + self.window - 1],
                            start,
                        )
                    )
            if segment_runs:
                positions = batch.drop_columns("data").take(
                    np.repeat(row_indices, [len(runs[0]) for runs in segment_runs])
                )
                yield pa.record_batch(
                    [*positions.columns, *map(np.concatenate, zip(*segment_runs))],
                    _RUN_SCHEMA.names,
                ).cast(_RUN_SCHEMA)

    def _runs(self, segment: Sequence, start: int) -> tuple[np.ndarray, ...]:
        hashes = window_hashes(
            self.units.codes(segment), self.window - self.choices + 1, self.depth
        )
        # Pack each hash's position into its low bits, so the minimum also gives its position (leftmost on ties).
        position_mask = np.uint64(2 ** (SEGMENT_SIZE + self.window).bit_length() - 1)
        packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = sliding_minimum(packed, self.choices)
        minimizer_starts = find_run_starts(minimizers)
        anchors = hashes[minimizers[minimizer_starts] & position_mask].view(np.int64)
        anchor_changes = find_run_starts(anchors)
        run_starts = minimizer_starts[anchor_changes]
        lengths = np.diff(run_starts, append=len(minimizers))
        occurrences = np.diff(anchor_changes, append=len(minimizer_starts))
        return start + run_starts, lengths, anchors[anchor_changes], occurrences

    def cut_pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the text for each block, merging adjacent runs of a segment that are routed to the same block."""
        for batch in batches:
            pieces, seen_counts = [], Counter()
            for row_id, row_digest, offset, data, routes in zip(
                *map(values_of, batch.columns)
            ):
                # Two copies of a duplicate row are enough to detect its repeats, so skip the rest.
                seen_counts[row_id, row_digest, offset] += 1
                if seen_counts[row_id, row_digest, offset] > 2:
                    continue
                sequence = self.units.split(data)
                runs_by_route = defaultdict(list)
                for block, is_hot, start, length in map(dict.values, routes):
                    runs_by_route[block, is_hot, start // SEGMENT_SIZE].append(
                        (start, start + length)
                    )
                for (block, is_hot, _), runs in runs_by_route.items():
                    for start, end in merge_ranges(runs):
                        piece = self.units.join(sequence[start : end + self.window - 1])
                        pieces.append(
                            (row_id, row_digest, offset + start, piece, block, is_hot)
                        )
            yield to_record_batch(pieces, _PIECE_SCHEMA)

    def search_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search for duplicates, batching small blocks together. Duplicates found across blocks are equally valid."""
        for pieces in rebatch_by_key(batches, "block"):
            block_starts = find_run_starts(pieces["block"].to_numpy())
            byte_offsets = np.cumulative_sum(
                pc.binary_length(pieces["data"]).to_numpy(), include_initial=True
            )
            split_points = block_starts[
                find_run_starts(byte_offsets[block_starts] // SEARCHED_BYTES)
            ]
            for start, end in pairwise([*split_points, len(pieces)]):
                yield to_record_batch(
                    list(self._findings(pieces[start:end])), _FINDING_SCHEMA
                )

    def _findings(self, pieces: pa.Table) -> Iterator[tuple]:
        sequences = [self.units.split(data) for data in values_of(pieces["data"])]
        is_repeated, is_redundant = self.search(sequences, self.window)
        overlap = self.window - 1
        bounds = pairwise(
            accumulate((len(sequence) - overlap for sequence in sequences), initial=0)
        )
        metadata = zip(
            *(
                pieces[name].to_pylist()
                for name in (*ROW_KEY_COLUMNS, "offset", "crowded")
            )
        )
        for sequence, (first, last), (*key, offset, is_hot) in zip(
            sequences, bounds, metadata
        ):
            for start, end in find_true_ranges(is_repeated[first:last]):
                yield *key, offset + start, offset + end + overlap, None
            if is_hot:
                for start, end in find_true_ranges(~is_redundant[first:last]):
                    yield *key, offset + start, None, self.units.join(
                        sequence[start : end + overlap]
                    )
