"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A fingerprint is treated as a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then
some segment starts a chain in which the first ``j`` segments differ in at most ``j * d / m`` bits, for
every ``j`` (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
With ``m = d + 1`` the thresholds are 0, 1, 2 and so on.

The shuffle key enforces the first two segments of each chain: fingerprints share a bucket only if they match on
one segment and on all but one cell of the next. The rest of the chain prunes candidate pairs within a bucket
before the full Hamming distance check. Hot buckets are also split on the rest of the chain, which leaves
at most ``2 ** (CELL_BITS * d)`` fingerprints in each sub-bucket without losing any matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keepline.errors import InvalidInputError
from keepline.functions.values import constant
from keepline.llm.arrays import values_of, rebatch_by_key
from keepline.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from keepline.llm.documents import (
    ROW_KEY_COLUMNS,
    select_one_row_per_key,
    row_key,
    text_bytes,
    exclude_by_row_key,
)
from keepline.operators.lookup import materialize_and_check_broadcast, salted_join
from keepline.sources.scratch import materialize, materialize_and_count

BITS = 64
CELL_BITS = 4
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HOT_BUCKET_THRESHOLD = 4_096
ROW_BATCH_SIZE = 65_536


@dataclass(frozen=True)
class Chain:
    """A pigeonring chain: each segment's cell masks in order, and the cell of the second segment that may differ."""

    segments: tuple[tuple[int, ...], ...]
    free_cell: int

    @property
    def key_mask(self) -> int:
        """The mask of the bits shared by all fingerprints in a bucket."""
        return sum(self.segments[0]) + sum(self.segments[1]) - self.free_cell

    def finer_masks(self) -> list[int]:
        """Return a sub-bucket mask for each maximal set of differing cells that the chain's thresholds allow."""
        candidate_cells = [(1, self.free_cell)]
        candidate_cells += [
            (segment_idx, cell)
            for segment_idx, cells in enumerate(self.segments[2:], 2)
            for cell in cells
        ]
        return [
            2**BITS - 1 - sum(cell for _, cell in differing_cells)
            for differing_cells in combinations(candidate_cells, len(self.segments) - 1)
            if all(
                n_differing <= segment_idx
                for n_differing, (segment_idx, _) in enumerate(differing_cells, 1)
            )
        ]


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a long. Each bit is a majority vote over the shingles' XXH64 hashes.

    Ties resolve to 0. Only A to Z are lowercased. A text shorter than a shingle is treated as one shingle, and
    a text with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in values_of(texts)], pa.int64()
        )

    return simhash(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. A component's id is
    its smallest ``doc_id``, or null if all its ids are null. Null and empty texts are duplicates of each other,
    as are repeated rows. Other columns are dropped, and empty input produces an empty result.
    """
    components = _grouped(docs, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest ``doc_id`` and preserving all columns.

    Null ids sort last. Ties are broken on row content, so the result is deterministic.
    """
    near_duplicates = materialize(
        _grouped(docs, shingle_words, max_distance)
        .filter("component_size > 1")
        .select(*ROW_KEY_COLUMNS, "leads")
    )
    duplicate_keys, n_duplicate_keys = materialize_and_count(
        near_duplicates.filter("leads")
        .groupBy(ROW_KEY_COLUMNS)
        .count()
        .filter("count > 1")
    )
    deduplicated = exclude_by_row_key(
        docs,
        near_duplicates.filter("NOT leads")
        .select(ROW_KEY_COLUMNS)
        .union(duplicate_keys.select(ROW_KEY_COLUMNS)),
    )
    return (
        deduplicated.union(select_one_row_per_key(docs, duplicate_keys))
        if n_duplicate_keys
        else deduplicated
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values into the same components as all pairs within ``max_distance``."""
    chains = _build_chains(max_distance)
    masks = constant(
        [_to_signed_long(chain.key_mask) for chain in chains], "array<long>"
    )
    sub_bucket_masks = constant(
        [[_to_signed_long(mask) for mask in chain.finer_masks()] for chain in chains],
        "array<array<long>>",
    )
    bucket = xxhash64("chain", "mask", expr("fingerprint & mask")).alias("bucket")
    entries = fingerprints.select(
        "fingerprint", posexplode(masks).alias("chain", "mask")
    ).select("*", bucket)

    hot_buckets, can_broadcast = materialize_and_check_broadcast(
        entries.groupBy("bucket").count().filter(col("count") > hot_bucket_threshold)
    )
    with_counts = entries.join(
        broadcast(hot_buckets) if can_broadcast else hot_buckets, "bucket", "left"
    )
    effective_masks = when(isnull("count"), array("mask")).otherwise(
        get(sub_bucket_masks, "chain")
    )
    bucketed = with_counts.withColumn("mask", explode(effective_masks)).select(
        bucket, "chain", "fingerprint"
    )
    sorted_entries = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "chain", "fingerprint"
    )
    return sorted_entries.mapInArrow(
        partial(_find_edges_in_buckets, chains=chains), EDGE_SCHEMA
    )


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Find the components of the distinct fingerprints, then attach them to the rows with a salted join."""
    derived_columns = [
        fingerprint(shingle_words).alias("fingerprint"),
        spark_partition_id().alias("origin"),
    ]
    rows = materialize(docs.select("doc_id", *row_key(), *derived_columns))
    sort_key = struct(isnull("doc_id").alias("unnamed"), *ROW_KEY_COLUMNS)
    nodes = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("leader"), count("*").alias("size")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    labeled_nodes = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_stats = labeled_nodes.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("size").alias("size")
    )
    component_lookup = (
        labeled_nodes.select("fingerprint", "root")
        .join(materialize(component_stats.filter("size > 1")), "root")
        .drop("root")
    )
    joined = salted_join(rows, component_lookup, "fingerprint", ["origin"]).withColumn(
        "leader", coalesce("leader", sort_key)
    )
    return joined.withColumns(
        {
            "component_id": expr("IF(leader.unnamed, NULL, leader.row_id)"),
            "component_size": expr("coalesce(size, 1)"),
            "leads": col("leader") == sort_key,
        }
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), ROW_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + ROW_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _build_chains(max_distance: int) -> list[Chain]:
    cells = [(2**CELL_BITS - 1) << shift for shift in range(0, BITS, CELL_BITS)]
    if not 1 <= max_distance < len(cells) // 2:
        raise InvalidInputError(
            f"The bit distance must be from 1 to {len(cells) // 2 - 1}."
        )
    boundaries = [len(cells) * i // (max_distance + 1) for i in range(max_distance + 2)]
    ring = tuple(tuple(cells[start:end]) for start, end in pairwise(boundaries))
    rotations = [ring[start:] + ring[:start] for start in range(len(ring))]
    return [Chain(segments, cell) for segments in rotations for cell in segments[1]]


def _to_signed_long(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def _find_edges_in_buckets(
    batches: Iterator[pa.RecordBatch], chains: list[Chain]
) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate edges by comparing the fingerprints within each bucket at increasing row offsets."""
    prefix_masks = np.array(
        [[sum(cells) for cells in chain.segments] for chain in chains], np.uint64
    ).cumsum(axis=1)
    n_segments = prefix_masks.shape[1]
    max_distance = n_segments - 1
    for batch in rebatch_by_key(batches, "bucket", ROW_BATCH_SIZE):
        buckets, chain_ids, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        left, offset = np.arange(len(batch) - 1), 1
        edges = []
        while len(left := left[buckets[left] == buckets[left + offset]]):
            candidates = left
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            for length in range(2, n_segments):
                prefix_distances = np.bitwise_count(
                    diff_bits & prefix_masks[chain_ids[candidates], length - 1]
                )
                is_viable = prefix_distances <= length * max_distance // n_segments
                candidates = candidates[is_viable]
                diff_bits = diff_bits[is_viable]
            candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
            edges.append(
                np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
            )
            offset += 1
            left = left[left + offset < len(batch)]
        if edges:
            yield to_star_edges(*np.concatenate(edges, axis=1))
