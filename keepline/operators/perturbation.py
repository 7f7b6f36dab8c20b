"""Synthetic labels and injected data quality issues, for testing jobs against a known ground truth.

All randomness is derived from a hash of the row's key, so results do not depend on partitioning.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, when

from keepline.functions.values import quoted, seeded_hash, seeded_uniform
from keepline.operators.rows import rank_top_n
from keepline.operators.sampling import SEED, StratifiedSplitter
from keepline.schema import KEY, SEQUENCE


def sample_bernoulli_label(
    probability: Column, key: str = KEY, seed: int = SEED
) -> Column:
    """Return a label that is 1 with the given probability and 0 otherwise."""
    return (seeded_uniform(key, seed, "label") < probability).cast("int")


def nullify_random_values(
    df: DataFrame, fractions: Mapping[str, float], key: str = SEQUENCE, seed: int = SEED
) -> DataFrame:
    """Set each column to null in an exact fraction of all rows (rounded down), sampling columns independently.

    Only non-null, non-NaN values are sampled. If there are too few, all of them are set to null.
    """
    for column, fraction in fractions.items():
        is_missing = f"int({quoted(column)} IS NULL OR isnan(try_cast({quoted(column)} AS double)))"
        splitter = StratifiedSplitter(
            df, key, seed, f"blank {column}", stratum=is_missing
        )
        null_count = min(
            splitter.sizes[0],
            math.floor(Fraction(str(fraction)) * splitter.sizes.total()),
        )
        split_df = splitter.deal(
            {0: [null_count, splitter.sizes[0] - null_count]}, "_part"
        )
        df = split_df.withColumn(
            column, when(~col("_part").eqNullSafe(0), col(column))
        ).drop("_part")
    return df


def append_duplicate_rows(
    df: DataFrame, num_duplicates: int, exclude_last: int = 5, seed: int = SEED
) -> DataFrame:
    """Append duplicates of ``num_duplicates`` different rows, sampled from all but the last ``exclude_last``."""
    tail_ids = [
        row[0]
        for row in df.select(SEQUENCE).orderBy(desc(SEQUENCE)).take(exclude_last + 1)
    ]
    if len(tail_ids) <= exclude_last:
        return df
    sort_hash = seeded_hash(SEQUENCE, seed, "repeat")
    sampled = rank_top_n(
        df.filter(col(SEQUENCE) <= tail_ids[-1]),
        [sort_hash, SEQUENCE],
        num_duplicates,
        "place",
    )
    return df.unionByName(
        sampled.withColumn(SEQUENCE, expr(f"{tail_ids[0]}L + place")).drop("place")
    )
