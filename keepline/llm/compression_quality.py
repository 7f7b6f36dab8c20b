"""Score text quality by comparing compressed sizes under dictionaries trained on good and on bad text.

A text is compressed in independent chunks, so that the dictionaries matter as much at its end as at its
start. The difference between the two sizes, normalised by the larger, is converted to a probability by Platt
scaling. That difference is the only evidence of quality, so a text with no difference scores low.

Noise barely compresses with either dictionary, and highly repetitive text compresses to almost nothing. Any small
difference they show is an artifact of the dictionaries' character frequencies. A difference in favour of the good
dictionary is therefore penalised as the compression ratio leaves the typical range for good text. The penalty never
raises a score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, pmod, xxhash64

from keepline.llm.arrays import values_of
from keepline.llm.documents import bounded_sample, get_valid_labels, text_bytes
from keepline.sources.scratch import materialize

BAD, GOOD = 0, 1
CHUNK_BYTES = 512
DICTIONARY_BYTES = 64 * 2**10
LEVEL = 3
EMPTY_FRAME_BYTES = 9
MAX_DOCS_PER_LABEL = 4_000
MAX_CHUNKS_PER_LABEL = 8_000
MAX_SCORE_WITHOUT_EVIDENCE = 0.2
TYPICAL_RATIO_QUANTILES = (0.05, 0.95)
NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality model: the (bad, good) dictionaries, good text's typical compression ratios, and the calibration."""

    dictionaries: tuple[bytes, bytes]
    usual_ratios: tuple[float, float] = (0.0, 1.0)
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_docs_per_label: int = MAX_DOCS_PER_LABEL,
        max_chunks_per_label: int = MAX_CHUNKS_PER_LABEL,
        max_score_without_evidence: float = MAX_SCORE_WITHOUT_EVIDENCE,
    ) -> "CompressionClassifier":
        """Fit on a sample of at most ``max_docs_per_label`` documents for each label, 1 (good) and 0 (bad).

        Half of the sample trains the dictionaries, on at most ``max_chunks_per_label`` chunks each. The other half,
        which shares no text with the first, is reweighted to the true class proportions and calibrates the score.
        However rare bad documents are, a size difference of zero scores at most ``max_score_without_evidence``.
        Null and conflicting labels are ignored. If the calibration set lacks either label, every text scores 0.5.
        """
        labelled = materialize(
            get_valid_labels(labels, label_column).join(
                docs.select("doc_id"), "doc_id", "left_semi"
            )
        )
        label_counts = {BAD: 0, GOOD: 0} | dict(
            labelled.groupBy("label").count().collect()
        )
        bad, good = (
            bounded_sample(
                labelled.filter(f"label = {label}"),
                label_counts[label],
                max_docs_per_label,
                "compression",
            )
            for label in (BAD, GOOD)
        )
        texts = docs.select("doc_id", text_bytes().alias("data")).join(
            broadcast(bad.union(good)), "doc_id"
        )
        sample = materialize(
            texts.groupBy("doc_id", "label").agg(F.min("data").alias("data"))
        )
        is_holdout = pmod(xxhash64("data"), lit(2)) == 0

        train_set = sample.filter(~is_holdout)
        chunks = [
            _sample_chunks(train_set.filter(f"label = {label}"), max_chunks_per_label)
            for label in (BAD, GOOD)
        ]
        # Use the same size for both dictionaries, or the larger one would compress any text better.
        dict_size = min(
            DICTIONARY_BYTES,
            *(sum(map(len, label_chunks)) // 4 for label_chunks in chunks),
        )
        dictionaries = _train_dictionary(chunks[BAD], dict_size), _train_dictionary(
            chunks[GOOD], dict_size
        )
        holdout = sample.filter(is_holdout).select(
            "label",
            _compression_metrics_column(dictionaries, col("data")).alias("measures"),
        )
        metrics = np.array(
            sorted(holdout.select("label", "measures.*").collect())
        ).reshape(-1, 3)
        is_good = metrics[:, 0] == GOOD
        differences = metrics[:, 1]
        ratios = metrics[:, 2]
        if is_good.all() or not is_good.any():
            return cls(dictionaries)
        ratio_bounds = tuple(
            np.quantile(ratios[is_good], TYPICAL_RATIO_QUANTILES).tolist()
        )
        evidence = _compute_evidence(differences, ratios, ratio_bounds)
        return cls(
            dictionaries,
            ratio_bounds,
            *_calibrate(evidence, is_good, label_counts, max_score_without_evidence),
        )

    def score(self) -> Column:
        """Return the probability that ``text`` is good, using the full text and no other column.

        Equal texts get equal scores. Null or empty text has no size difference, nor does noise that neither
        dictionary compresses. These score at most the ``max_score_without_evidence`` passed to ``fit`` (default 0.2).
        """
        dictionaries = self.dictionaries
        ratio_bounds = self.usual_ratios

        @arrow_udf("double")
        def size_difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for differences, ratios in _compute_compression_metrics(
                dictionaries, batches
            ):
                yield pa.array(_compute_evidence(differences, ratios, ratio_bounds))

        return 1 / (
            1 + exp(-self.intercept - self.slope * size_difference(text_bytes()))
        )


def _sample_chunks(texts: DataFrame, max_chunks: int) -> list[bytes]:
    starts_sql = f"sequence(1, greatest(length(data), 1), {CHUNK_BYTES})"
    chunks = texts.selectExpr(
        f"explode(transform({starts_sql}, at -> substring(data, at, {CHUNK_BYTES}))) AS chunk"
    )
    sample = chunks.distinct().orderBy(xxhash64("chunk"), "chunk").limit(max_chunks)
    return [bytes(row.chunk) for row in sample.collect()]


def _train_dictionary(chunks: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, chunks, k=64, d=6, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to raw text, which is also a valid dictionary.
        return b"".join(chunks)[:dict_size]


def _compute_compression_metrics(
    dictionaries: tuple[bytes, bytes], batches: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield a two-row array for each batch of texts: normalised size differences and compression ratios."""
    compressors = [
        zstandard.ZstdCompressor(
            LEVEL, dictionary, write_content_size=False, write_dict_id=False
        )
        for dictionary in map(zstandard.ZstdCompressionDict, dictionaries)
    ]

    def compute_metrics(text: bytes) -> tuple[float, float]:
        chunks = [
            text[start : start + CHUNK_BYTES]
            for start in range(0, max(len(text), 1), CHUNK_BYTES)
        ]
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        )
        return (bad_size - good_size) / max(bad_size, good_size), min(
            bad_size, good_size
        ) / (len(text) + EMPTY_FRAME_BYTES * len(chunks))

    for batch in batches:
        yield np.array([compute_metrics(text) for text in values_of(batch)]).reshape(
            -1, 2
        ).T


def _compression_metrics_column(
    dictionaries: tuple[bytes, bytes], data: Column
) -> Column:
    @arrow_udf("difference double, ratio double")
    def compression_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for metrics in _compute_compression_metrics(dictionaries, batches):
            yield pa.StructArray.from_arrays(metrics, ["difference", "ratio"])

    return compression_metrics(data)


def _compute_evidence(
    differences: np.ndarray, ratios: np.ndarray, ratio_bounds: tuple[float, float]
) -> np.ndarray:
    """Reduce each positive difference by how far its ratio lies outside ``ratio_bounds``, clamping at zero."""
    return differences - np.minimum(
        np.abs(ratios - ratios.clip(*ratio_bounds)), differences.clip(0)
    )


def _calibrate(
    evidence: np.ndarray,
    is_good: np.ndarray,
    label_counts: dict[int, int],
    max_score_at_zero: float,
) -> list[float]:
    """Fit a logistic regression on Platt's smoothed targets, which keep the weights finite for separable classes."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    sample_weights = np.where(
        is_good, label_counts[GOOD] / n_good, label_counts[BAD] / n_bad
    ) / sum(label_counts.values())

    def fit_logistic(features: np.ndarray, offset: float) -> list[float]:
        weights, ridge = np.zeros(len(features)), 1e-7
        for _ in range(NEWTON_STEPS):
            probs = (1 + np.tanh((offset + weights @ features) / 2)) / 2
            gradient = features @ (sample_weights * (targets - probs)) - ridge * weights
            hessian = (
                features * sample_weights * probs * (1 - probs)
            ) @ features.T + ridge * np.eye(len(features))
            weights += np.linalg.solve(hessian, gradient) / 2
        return weights.tolist()

    max_intercept = math.log(max_score_at_zero / (1 - max_score_at_zero))
    coefs = fit_logistic(np.stack([np.ones(len(evidence)), evidence]), 0)
    return (
        coefs
        if coefs[0] <= max_intercept
        else [max_intercept, *fit_logistic(evidence[None], max_intercept)]
    )
