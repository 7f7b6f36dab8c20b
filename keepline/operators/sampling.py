"""Deterministic, exact-size sampling: train/test splits, folds and class weights.

Rows are ordered by a hash of their key, so the result depends only on the seed and the keys,
not on row order, partitioning or retries.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, try_element_at, when

from keepline.functions.values import constant, seeded_hash
from keepline.operators.rows import filter_labelled
from keepline.schema import KEY, LABEL

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5

# Rows are bucketed by hash prefix. A bucket that is too large to sort is subdivided by another BUCKET_BITS bits.
BUCKET_BITS = 12
MAX_SORTED_TICKETS = 1_000_000

ClassSizes = Mapping[int, int]


class _Bucket(NamedTuple):
    stratum: int
    prefix: int
    size: int


class StratifiedSplitter:
    """Randomly assigns the rows of each stratum to splits of exact sizes, without shuffling the table.

    Each row's sort key (the ``ticket`` column) is based on a hash of its unique key. Row counts per
    hash bucket identify the buckets that contain split boundaries, and only those are sorted. Each
    row is then assigned by comparing its sort key with the lower bound of each split.

    ``stratum`` is a low-cardinality integer SQL expression. Rows where it is null are left unassigned.
    """

    def __init__(
        self, df: DataFrame, key: str, seed: int, salt: str, stratum: str = "0"
    ):
        sort_key = struct(
            seeded_hash(key, seed, salt).alias("draw"), col(key).alias("key")
        )
        self._rows = df.withColumns({"_stratum": expr(stratum), "_ticket": sort_key})
        eligible = self._rows.filter("_stratum IS NOT NULL")
        self._tickets = eligible.selectExpr("_stratum AS stratum", "_ticket AS ticket")
        self._buckets = _count_buckets(self._tickets, BUCKET_BITS)
        self.sizes: Counter[int] = Counter()
        for stratum_id, _, size in self._buckets:
            self.sizes[stratum_id] += size

    def deal(self, split_sizes: Mapping[int, Sequence[int]], name: str) -> DataFrame:
        """Add each row's 0-based split index as ``name``. A stratum's split sizes must sum to its row count."""
        start_ranks = {
            stratum: list(accumulate(sizes, initial=1))[:-1]
            for stratum, sizes in split_sizes.items()
        }
        sort_key_type = self._tickets.schema["ticket"].dataType.simpleString()
        lower_bounds = constant(
            self._tickets_at(start_ranks), f"map<string, array<{sort_key_type}>>"
        )
        num_splits = max(map(len, split_sizes.values()))
        cases = " ".join(
            f"WHEN _ticket >= get(_firsts, {index}) THEN {index}"
            for index in reversed(range(num_splits))
        )
        # Exploding a one-element array stops a downstream filter on the split from inlining the hash into every branch.
        return (
            self._rows.withColumn(
                "_firsts", try_element_at(lower_bounds, expr("string(_stratum)"))
            )
            .withColumn(name, expr(f"explode(array(CASE {cases} END))"))
            .drop("_stratum", "_ticket", "_firsts")
        )

    def _tickets_at(self, ranks: Mapping[int, Sequence[int]]) -> dict[int, list[dict]]:
        """Return the sort keys at each stratum's ascending, 1-based ranks, skipping ranks beyond its size."""
        bits = BUCKET_BITS
        targets = [
            _locate_rank(
                [bucket for bucket in self._buckets if bucket.stratum == stratum], rank
            )
            for stratum, stratum_ranks in ranks.items()
            for rank in stratum_ranks
            if rank <= self.sizes[stratum]
        ]
        if not targets:
            return {}

        def filter_to_target_buckets() -> DataFrame:
            return self._tickets.filter(
                expr(_hash_prefix_sql(bits)).isin(
                    {bucket.prefix for bucket, _ in targets}
                )
            )

        while (
            bits + BUCKET_BITS < 64
            and max(bucket.size for bucket, _ in targets) > MAX_SORTED_TICKETS
        ):
            sub_buckets = defaultdict(list)
            for sub_bucket in _count_buckets(
                filter_to_target_buckets(), bits + BUCKET_BITS
            ):
                sub_buckets[
                    sub_bucket.stratum, sub_bucket.prefix >> BUCKET_BITS
                ].append(sub_bucket)
            targets = [
                _locate_rank(sub_buckets[bucket.stratum, bucket.prefix], rank)
                for bucket, rank in targets
            ]
            bits += BUCKET_BITS
        matches = (
            filter_to_target_buckets()
            .withColumn("prefix", expr(_hash_prefix_sql(bits)))
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY stratum, prefix ORDER BY ticket) AS place",
            )
            .filter(
                " OR ".join(
                    f"prefix = {bucket.prefix} AND place = {rank}"
                    for bucket, rank in targets
                )
            )
        )
        sort_keys = {
            (row.stratum, row.prefix, row.place): row.ticket.asDict()
            for row in matches.collect()
        }
        return {
            stratum: [
                sort_keys[stratum, bucket.prefix, rank]
                for bucket, rank in targets
                if bucket.stratum == stratum
            ]
            for stratum in ranks
        }


def _hash_prefix_sql(bits: int) -> str:
    return f"shiftright(ticket.draw, {64 - bits})"


def _count_buckets(df: DataFrame, bits: int) -> list[_Bucket]:
    return sorted(
        _Bucket(*row)
        for row in df.groupBy("stratum", expr(_hash_prefix_sql(bits))).count().collect()
    )


def _locate_rank(buckets: Sequence[_Bucket], place: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the 1-based overall rank ``place``, and the rank within that bucket."""
    end_ranks = list(accumulate(bucket.size for bucket in buckets))
    index = bisect_left(end_ranks, place)
    return buckets[index], place - (end_ranks[index] - buckets[index].size)


def stratified_sample(
    df: DataFrame, size: int, stratum: str, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows from a larger DataFrame: one per stratum, and the rest proportionally."""
    splitter = StratifiedSplitter(df, KEY, seed, "sample", stratum)
    remaining = size - len(splitter.sizes)
    candidates = splitter.sizes.total() - len(splitter.sizes)
    split_sizes = {}
    for stratum_id, stratum_size in splitter.sizes.items():
        extra_rows = remaining * (stratum_size - 1) // max(candidates, 1)
        split_sizes[stratum_id] = [1 + extra_rows, stratum_size - 1 - extra_rows]
        remaining = remaining - extra_rows
        candidates = candidates - (stratum_size - 1)
    return splitter.deal(split_sizes, "_part").filter("_part = 0").drop("_part")


def count_classes(df: DataFrame) -> ClassSizes:
    """Count the rows with each label, 0 and 1."""
    return dict(
        enumerate(
            df.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
        )
    )


def allocate_test_rows(
    sizes: ClassSizes, test_fraction: float = TEST_SHARE
) -> ClassSizes:
    """Allocate the test set size, rounded up, across classes by largest remainder. Ties go to non-churners."""
    total = sum(sizes.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * total)
    non_churners = math.floor(
        Fraction(test_size * sizes[0], total or 1) + Fraction(1, 2)
    )
    return {0: non_churners, 1: test_size - non_churners}


def churner_weight(sizes: ClassSizes) -> float:
    """Return the churner weight that balances the two classes, or 1 if either class is empty."""
    return sizes[0] / sizes[1] if sizes[0] and sizes[1] else 1.0


def class_weight(sizes: ClassSizes) -> Column:
    """Return each row's training weight based on its class."""
    return _value_by_class({0: 1.0, 1: churner_weight(sizes)})


def add_class_weights(customers: DataFrame) -> DataFrame:
    """Return the labelled customers with a class ``weight`` column."""
    return filter_labelled(customers).withColumn(
        "weight", class_weight(count_classes(customers))
    )


class StratifiedSplit:
    """Train/test split and fold assignment of labelled customers, stratified by churn label.

    ``rows`` holds them with ``split``, ``fold``, ``class_rows`` and ``class_test_rows``. Train and test
    rows are spread evenly across folds, so the two assignments are independent. ``everybody`` also
    includes the remaining customers, whose ``split`` is ``unlabelled``.
    """

    def __init__(
        self,
        customers: DataFrame,
        test_fraction: float = TEST_SHARE,
        folds: int = FOLDS,
        seed: int = SEED,
    ):
        splitter = StratifiedSplitter(
            customers,
            KEY,
            seed,
            "strata",
            stratum=f"IF({LABEL} IN (0, 1), int({LABEL}), NULL)",
        )
        self.sizes = {label: splitter.sizes[label] for label in (0, 1)}
        self.test_sizes = allocate_test_rows(self.sizes, test_fraction)
        self.train_sizes = {
            label: size - self.test_sizes[label] for label, size in self.sizes.items()
        }
        fold_sizes = {
            label: _compute_fold_sizes(self.sizes[label], self.test_sizes[label], folds)
            for label in (0, 1)
        }
        split_columns = {
            "split": expr(
                f"IF(_part IS NULL, 'unlabelled', IF(_part < {folds}, 'test', 'train'))"
            ),
            "fold": expr(f"_part % {folds} + 1"),
            "class_rows": _value_by_class(self.sizes).cast("bigint"),
            "class_test_rows": _value_by_class(self.test_sizes).cast("bigint"),
        }
        self.everybody = (
            splitter.deal(fold_sizes, "_part").withColumns(split_columns).drop("_part")
        )
        self.rows = filter_labelled(self.everybody)

    def describe(self) -> str:
        """Format the size and churn rate of the train and test sets for logging."""
        summaries = []
        for split, sizes in (("train", self.train_sizes), ("test", self.test_sizes)):
            total = sum(sizes.values())
            summaries.append(
                f"{split}: {total} customers, {sizes[1] / (total or 1):.2%} churn"
            )
        return "; ".join(summaries)


def _compute_fold_sizes(class_rows: int, test_rows: int, folds: int) -> list[int]:
    """Return one class's test row counts per fold, followed by its train row counts, allocated round-robin."""
    test_sizes = [len(range(fold, test_rows, folds)) for fold in range(folds)]
    return test_sizes + [
        len(range(fold, class_rows, folds)) - test_sizes[fold] for fold in range(folds)
    ]


def _value_by_class(values: Mapping[int, float]) -> Column:
    return when(col(LABEL) == 1, values[1]).when(col(LABEL) == 0, values[0])
