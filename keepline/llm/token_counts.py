"""Per-document token counts, cached to avoid encoding the same text twice.

The cache is a Parquet table of content digests and counts, partitioned by tokenizer version.
Entries are valid regardless of which run wrote them, so the cache is append-only, and failed or
concurrent runs cannot corrupt it.
"""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, first, lit, sha2, unhex

from keepline.errors import InvalidInputError, MissingInputError
from keepline.llm.arrays import values_of
from keepline.llm.documents import text_or_empty
from keepline.operators.lookup import salted_join
from keepline.sources.scratch import materialize, materialize_and_count, shuffle_cleanup
from keepline.sources.storage import Location

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
CACHE_SCHEMA = "content_digest binary, n_tokens long"
MAX_VOCABULARY_BYTES = 64 * 2**20
TEXT_BATCH_SIZE = 512
WORD_BATCH_SIZE = 1_024
MAX_WORD_CACHE_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file. The file only needs to exist on the driver."""
        file = Path(path)
        if not file.is_file():
            raise MissingInputError(f"Cannot find a tokenizer at {path}.")
        if (
            file.suffix not in LIBRARY_BY_EXTENSION
            or file.stat().st_size > MAX_VOCABULARY_BYTES
        ):
            raise InvalidInputError(
                f"{path} is no .json or .model file of at most {MAX_VOCABULARY_BYTES} bytes."
            )
        return cls(LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of the file contents and the library version, since either can affect token counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)} ".encode() + self.content
        ).hexdigest()


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens``, and whether the count was ``cached`` before this call.

    Texts are encoded without truncation, added special tokens or padding. Null text is treated as empty,
    and ``normalise`` can apply further steps such as trimming. Digests and counts are both computed from
    the normalised text, so callers that normalise differently can share ``cache_dir``.

    Rows with null or duplicate ids each get their own count, and other columns are dropped. Empty input
    produces an empty result and leaves the cache unchanged.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_dir}/tokenizer_digest={vocabulary.digest}"
    texts = docs.select(
        "doc_id",
        (normalise(text_or_empty()) if normalise else text_or_empty()).alias("text"),
    )
    texts = texts.withColumn("content_digest", unhex(sha2("text", 256)))
    metadata_exprs = [
        "bigint(octet_length(text)) AS n_bytes",
        "spark_partition_id() AS origin",
    ]
    rows = materialize(texts.selectExpr("doc_id", "content_digest", *metadata_exprs))

    cache_lookup = (
        rows.select("content_digest")
        .distinct()
        .join(_read_cached_counts(spark, partition_path), "content_digest", "left")
    )
    cache_lookup, n_misses = materialize_and_count(
        cache_lookup, "int(n_tokens IS NULL)"
    )
    counts = cache_lookup.filter("n_tokens IS NOT NULL").withColumn("cached", lit(True))
    if n_misses:
        # Materialize cache misses separately so Spark can tell when there are few and shuffle only their texts.
        misses = materialize(
            cache_lookup.filter("n_tokens IS NULL").select("content_digest")
        )
        distinct_texts = texts.groupBy("content_digest").agg(
            first("text").alias("text")
        )
        with shuffle_cleanup(spark):
            new_counts = materialize(
                _compute_token_counts(
                    distinct_texts.join(misses, "content_digest", "left_semi"),
                    vocabulary,
                )
            )
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return salted_join(rows, counts, "content_digest", ["origin"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    if not Location(spark, partition_path).matches():
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return entries.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    library = vocabulary.library
    broadcast_content = texts.sparkSession.sparkContext.broadcast(vocabulary.content)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each task has one core, so extra threads would only add per-thread heap overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        token_counter = _build_token_counter(library, broadcast_content.value)
        for batch in batches:
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                yield pa.array(
                    token_counter(batch[start : start + TEXT_BATCH_SIZE]), pa.int64()
                )

    return texts.select("content_digest", n_tokens("text").alias("n_tokens"))


def _build_token_counter(
    library: str, content: bytes
) -> Callable[[pa.Array], list[int] | np.ndarray]:
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(processor.encode(text)) for text in values_of(texts)]
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_on_spaces(json.loads(content)):
        return _CachedTokenCounter(tokenizer)
    return lambda texts: _get_encoded_lengths(tokenizer, values_of(texts), at_once=1)


def _get_encoded_lengths(
    tokenizer: tokenizers.Tokenizer, texts: Iterator[str], at_once: int
) -> list[int]:
    encoded_batches = (
        tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
        for batch in batched(texts, at_once)
    )
    return [len(encoding) for encodings in encoded_batches for encoding in encodings]


def _splits_on_spaces(config: dict) -> bool:
    """Check that no token can span a word and the following space, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["model"].get("dropout")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens") or ()
        )
    )


class _CachedTokenCounter:
    """Counts each text's tokens by summing cached per-word counts, which avoids re-encoding repeated words."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> np.ndarray:
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        # Split before a space that follows a visible ASCII character or a two-byte character at or above U+00C0.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[2:-1] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        is_boundary[:-1] &= data == 0x20
        is_boundary[text_offsets - text_offsets[0]] = True
        word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        ).dictionary_encode()
        cumulative_counts = np.cumulative_sum(
            self._counts(words.dictionary)[words.indices.to_numpy()],
            include_initial=True,
        )
        return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])

    def _counts(self, distinct_words: pa.Array) -> np.ndarray:
        if self._known_bytes > MAX_WORD_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_pylist()
        misses = [word for word in words if word not in self._known]
        self._known.update(
            zip(
                misses,
                _get_encoded_lengths(self._tokenizer, iter(misses), WORD_BATCH_SIZE),
            )
        )
        self._known_bytes += sum(map(str.__sizeof__, misses))
        return np.fromiter(map(self._known.get, words), np.int64, len(words))
