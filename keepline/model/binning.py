"""Candidate split thresholds and feature binning for tree training.

The thresholds match those MLlib's trees compute on the same rows, so both implementations produce the same model.
"""

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.errors import InvalidInputError
from keepline.operators.sampling import ClassSizes
from keepline.schema import LABEL

MIN_THRESHOLD_ROWS = 10_000
CODES_PER_BYTE = 256


class Binning:
    """Maps feature values to bins. Bin ``n`` holds the values that exceed ``n`` of the feature's ``thresholds``.

    Features with few bins are bundled into one mixed-radix byte, so each pass reads and aggregates them together.
    """

    def __init__(self, thresholds: Sequence[np.ndarray]):
        self.thresholds = thresholds
        self.sizes = [len(edges) + 1 for edges in thresholds]
        self.bundles: list[list[int]] = []
        for slot in sorted(range(len(thresholds)), key=lambda slot: -self.sizes[slot]):
            candidates = (
                bundle
                for bundle in self.bundles
                if math.prod(self.shape([*bundle, slot])) <= CODES_PER_BYTE
            )
            if bundle := next(candidates, None):
                bundle.append(slot)
            else:
                self.bundles.append([slot])
        self.most_codes = max(math.prod(self.shape(bundle)) for bundle in self.bundles)
        self._digits = {
            slot: (
                bundle_idx,
                position == 0,
                math.prod(self.shape(bundle[position + 1 :])),
            )
            for bundle_idx, bundle in enumerate(self.bundles)
            for position, slot in enumerate(bundle)
        }

    def shape(self, bundle: Sequence[int]) -> list[int]:
        """Return the number of bins for each feature in a bundle."""
        return [self.sizes[slot] for slot in bundle]

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode a (features, rows) matrix of values as a (bundles, rows) matrix of codes."""
        bins = [
            np.searchsorted(edges, row) for edges, row in zip(self.thresholds, values)
        ]
        codes = [
            np.ravel_multi_index([bins[slot] for slot in bundle], self.shape(bundle))
            for bundle in self.bundles
        ]
        return np.array(codes, dtype=np.min_scalar_type(max(self.sizes) - 1))

    def decode(
        self, codes: np.ndarray, slots: Iterable[int] | None = None
    ) -> dict[int, np.ndarray]:
        """Decode bundle codes into bin indices keyed by slot, for all features or only those in ``slots``."""
        bins = {}
        for slot in self._digits if slots is None else slots:
            bundle_idx, is_first, stride = self._digits[slot]
            quotient = codes[bundle_idx] // stride if stride > 1 else codes[bundle_idx]
            bins[slot] = (
                quotient
                if is_first
                else quotient - quotient // self.sizes[slot] * self.sizes[slot]
            )
        return bins


def as_matrix(inputs: pa.Array, num_features: int) -> np.ndarray:
    """Convert an Arrow array of feature vectors to a (features, rows) matrix, rejecting non-finite values."""
    values = inputs.flatten().to_numpy().reshape(-1, num_features).T
    if not np.isfinite(values).all():
        raise InvalidInputError(
            "The feature table holds NaN or infinite values. Check the features stage."
        )
    return values


def choose_binning(
    vectors_df: DataFrame,
    num_features: int,
    class_sizes: ClassSizes,
    churner_weight: float,
    max_bins: int,
    seed: int,
) -> Binning:
    """Split each feature into bins of roughly equal weight. ``class_sizes`` holds the class counts of ``vectors_df``.

    Thresholds are computed from a seeded sample of about ``max_bins`` squared rows.
    """
    num_rows = class_sizes[0] + class_sizes[1]
    fraction = min(1.0, max(max_bins**2, MIN_THRESHOLD_ROWS) / num_rows)
    sample = _sample_rows(
        vectors_df.select("features", LABEL), fraction, seed
    ).toArrow()
    weights = np.where(sample[LABEL].to_numpy() == 1, churner_weight, 1.0)
    expected_weight = fraction * (class_sizes[0] + churner_weight * class_sizes[1])
    values = as_matrix(sample["features"].combine_chunks(), num_features)
    return Binning(
        [
            _compute_thresholds(row, weights, expected_weight, min(max_bins, num_rows))
            for row in values
        ]
    )


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. ``DataFrame.sample`` would pick others and change the model."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Select thresholds from the midpoints between distinct values. Zero gets the remainder of ``expected_weight``."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= num_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    thresholds = []
    target = expected_weight / num_bins
    for midpoint, weight_before, weight_after in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(weight_before - target) < abs(weight_after - target):
            thresholds.append(midpoint)
            target += expected_weight / num_bins
    return np.array(thresholds)
