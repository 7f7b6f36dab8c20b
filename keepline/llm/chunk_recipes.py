"""Exact deduplication using content-defined chunking and chunk recipes.

A text is split wherever a rolling Gear hash of its last 32 bytes falls below a threshold (Xia et al., "FastCDC",
2016), so identical content is chunked the same way regardless of its offset. Every distinct chunk gets an ID: its
hash, plus its index among the distinct byte strings with that hash. IDs are therefore verified against the bytes, and
a hash collision costs a little time but never merges two different texts. A text's recipe is the ordered list of its
chunk IDs, and two texts are equal if and only if their recipes are.

Bytes are shuffled once, as chunks already deduplicated on the map side, so a very long document is spread over many
tasks and a heavily duplicated one adds little shuffle data. All later steps shuffle only recipes.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from keepline.errors import InvalidInputError
from keepline.llm.documents import (
    ROW_KEY_COLUMNS,
    select_one_row_per_key,
    row_key,
    text_bytes,
    exclude_by_row_key,
)
from keepline.operators.lookup import join_lookup, salted_join
from keepline.sources.scratch import materialize, materialize_and_count, shuffle_cleanup

GEAR_BYTES = 32
BYTES_AT_ONCE = 2**16

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizing: after ``min_bytes``, one in ``spacing`` positions is a boundary, capped at ``max_bytes``."""

    min_bytes: int = 256
    spacing: int = 1_024
    max_bytes: int = 8_192

    def __post_init__(self):
        if not GEAR_BYTES <= self.min_bytes <= self.max_bytes or self.spacing < 2:
            raise InvalidInputError(
                f"Chunks need {GEAR_BYTES} <= min_bytes <= max_bytes, and a spacing from 2."
            )

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, row key, bytes as ``data``, and ``chunks`` array (empty for empty text)."""

        @arrow_udf("array<int>")
        def chunk_ends(texts: pa.Array) -> pa.Array:
            return self._ends(texts.cast(pa.large_binary()))

        start_sql = "coalesce(get(ends, number - 1), 0)"
        chunks_col = expr(
            f"transform(ends, (end, number) -> substring(data, {start_sql} + 1, end - {start_sql}))"
        )
        texts = docs.select("doc_id", *row_key(), text_bytes().alias("data"))
        return (
            texts.withColumn("ends", chunk_ends("data"))
            .withColumn("chunks", chunks_col)
            .drop("ends")
        )

    def _ends(self, texts: pa.LargeBinaryArray) -> pa.Array:
        """Return the chunk end offsets of each text.

        Texts are hashed as one buffer. The minimum chunk size keeps a boundary's hash window out of the previous text.
        """
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ].tolist()
        boundaries = [
            *_find_chunk_boundaries(
                np.frombuffer(data or b"", np.uint8)[: offsets[-1]], self.spacing
            ),
            offsets[-1],
        ]
        ends, list_offsets = [], [0]
        for start, stop in zip(offsets, offsets[1:]):
            pos = start
            while pos < stop:
                pos = min(
                    boundaries[
                        bisect_left(boundaries, min(pos + self.min_bytes, stop))
                    ],
                    pos + self.max_bytes,
                    stop,
                )
                ends.append(pos - start)
            list_offsets.append(len(ends))
        return pa.ListArray.from_arrays(list_offsets, pa.array(ends, pa.int32()))


@dataclass(frozen=True)
class ChunkedCorpus:
    """A corpus stored as its distinct ``chunks`` (``chunk_id`` and ``data``) and the ``recipes`` of its rows.

    Texts are compared byte for byte. A null text is treated as empty and has an empty recipe. Every row is a document
    regardless of its ID, and other columns are dropped. Empty input produces empty results.
    """

    chunks: DataFrame
    recipes: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
    ) -> "ChunkedCorpus":
        """Chunk ``docs``, resolve hash collisions and materialize recipes. Persisting chunks is up to the caller."""
        chunked = chunking.chunks(docs)
        exploded = chunked.select(
            *ROW_KEY_COLUMNS, posexplode("chunks").alias("place", "data")
        )
        by_hash = exploded.groupBy(_chunk_hash(col("data")).alias("hash"))
        hash_buckets = by_hash.agg(sort_array(collect_set("data")).alias("strings"))
        distinct_chunks = hash_buckets.select(
            "hash", posexplode("strings").alias("variant", "data")
        )
        with shuffle_cleanup(docs.sparkSession):
            collisions, n_collisions = materialize_and_count(
                distinct_chunks.filter("variant > 0").drop("hash")
            )

        hashed_docs = chunked.select(
            "doc_id",
            *ROW_KEY_COLUMNS,
            sha2("data", 256).alias("text_sha256"),
            monotonically_increasing_id().alias("serial"),
            transform("chunks", _chunk_hash).alias("hashes"),
        )
        if n_collisions:
            variants = map_from_entries(collect_set(struct("place", "variant"))).alias(
                "variants"
            )
            colliding = join_lookup(
                exploded, collisions, "data", ROW_KEY_COLUMNS, "inner"
            )
            hashed_docs = hashed_docs.join(
                colliding.groupBy(ROW_KEY_COLUMNS).agg(variants),
                ROW_KEY_COLUMNS,
                "left",
            )
        variant_sql = (
            "coalesce(try_element_at(variants, place), 0)" if n_collisions else "0"
        )
        recipe = expr(
            f"transform(hashes, (hash, place) -> named_struct('hash', hash, 'variant', {variant_sql}))"
        )
        recipes = materialize(
            hashed_docs.withColumn("recipe", recipe).drop("hashes", "variants")
        )
        return cls(
            distinct_chunks.selectExpr("struct(hash, variant) AS chunk_id", "data"),
            recipes,
        )

    def duplicate_groups(self) -> DataFrame:
        """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

        Exactly one row is kept per group of equal texts: one with the largest ID, even if that row is duplicated.
        Null IDs sort lowest.
        """
        return self._grouped().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the ``docs`` this corpus was built from, keeping the full row with the largest ID per text."""
        duplicates = materialize(
            self._grouped().filter("group_size > 1").select(*ROW_KEY_COLUMNS, "kept")
        )
        return exclude_by_row_key(docs, duplicates).union(
            select_one_row_per_key(docs, duplicates.filter("kept"))
        )

    def _grouped(self) -> DataFrame:
        """Add duplicate group columns. Map-side aggregation and a salted join avoid skew from large groups."""
        sort_key = struct("doc_id", "serial")
        groups = self.recipes.groupBy("recipe").agg(
            F.max(sort_key).alias("keeper"), count("*").alias("copies")
        )
        with_partition_id = self.recipes.withColumn("origin", shiftright("serial", 33))
        joined = salted_join(
            with_partition_id,
            materialize(groups.filter("copies > 1")),
            "recipe",
            ["origin"],
        )
        survivor = coalesce("keeper", sort_key)
        return joined.withColumns(
            {
                "keep_id": survivor["doc_id"],
                "group_size": coalesce("copies", lit(1)),
                "kept": survivor["serial"] == col("serial"),
            }
        )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the full row with the largest ``doc_id`` for each distinct text. Null text is treated as empty."""
    return ChunkedCorpus.of(docs, chunking).keep_one_of_each(docs)


def _chunk_hash(chunk: Column) -> Column:
    return xxhash64(chunk)


def _find_chunk_boundaries(data: np.ndarray, spacing: int) -> list[int]:
    """Return the candidate chunk end offsets. Each byte is shifted out of the rolling hash within 32 more bytes."""
    boundaries = []
    for start in range(0, len(data), BYTES_AT_ONCE):
        overlap = min(start, GEAR_BYTES - 1)
        hashes = _GEAR.take(data[start - overlap : start + BYTES_AT_ONCE])
        width = 1
        while width < GEAR_BYTES:
            hashes[width:] += hashes[:-width] << width
            width *= 2
        boundaries += (
            start + 1 + np.flatnonzero(hashes[overlap:] < 2**32 // spacing)
        ).tolist()
    return boundaries
