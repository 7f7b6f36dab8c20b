"""An invented raw customer table of any size, for demonstrations and for trying the jobs on a cluster."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bround, col, floor, format_string, get, lit, ln

from keepline import schema
from keepline.functions.rules import rule_probability
from keepline.functions.values import seeded_uniform
from keepline.operators.perturbation import (
    nullify_random_values,
    sample_bernoulli_label,
    append_duplicate_rows,
)
from keepline.operators.sampling import SEED

# Relative sampling weights for the values of each categorical column.
CATEGORY_WEIGHTS = {
    schema.GENDER: {"Male": 1, "Female": 1},
    schema.CITY: {
        "Jakarta": 25,
        "Surabaya": 12,
        "Bandung": 12,
        "Medan": 8,
        "Semarang": 8,
        "Makassar": 7,
        "Yogyakarta": 8,
        "Lainnya": 20,
    },
    schema.PLAN: {"Prabayar": 50, "Pascabayar": 35, "Hybrid": 15},
    schema.NETWORK: {"4G": 45, "5G": 35, "Fiber": 20},
    schema.QUOTA: {"5": 1, "10": 1, "25": 1, "50": 1, "100": 1, "Unlimited": 1},
    schema.BUNDLE: {"Yes": 40, "No": 60},
    schema.WALLET: {"Yes": 60, "No": 40},
    schema.PAYMENT: {
        "E-Wallet": 1,
        "Transfer Bank": 1,
        "Auto-debit": 1,
        "Kartu Kredit": 1,
    },
    schema.UPGRADED: {"Yes": 30, "No": 70},
}

# Data quality issues injected to exercise the cleaning stage: nulls and duplicate rows.
NULL_RATES = {schema.SATISFACTION: 0.02, schema.USAGE: 0.015}
DUPLICATE_ROW_COUNT = 10


def generate_customers(
    spark: SparkSession, n_customers: int = 7_000, seed: int = SEED
) -> DataFrame:
    """Generate customers with independent features, churn sampled from the rule score, and some nulls and duplicates."""

    def sample_uniform(salt: str) -> Column:
        return seeded_uniform("id", seed, salt)

    def sample_int(name: str, low: int, high: int) -> Column:
        return low + floor(sample_uniform(name) * (high - low + 1))

    def sample_gamma(name: str, shape: int, scale: float) -> Column:
        return bround(
            -scale * sum(ln(sample_uniform(f"{name} {term}")) for term in range(shape)),
            2,
        )

    column_exprs = {
        schema.SEQUENCE: col("id") + 1,
        schema.KEY: format_string("CUST-%05d", "id"),
        **{
            name: _weighted_choice(sample_uniform(name), weights)
            for name, weights in CATEGORY_WEIGHTS.items()
        },
        schema.AGE: sample_int(schema.AGE, 18, 64),
        schema.TENURE: sample_int(schema.TENURE, 0, 71),
        schema.SATISFACTION: sample_int(schema.SATISFACTION, 1, 5),
        schema.FEE: sample_gamma(schema.FEE, shape=5, scale=30),
        schema.USAGE: sample_gamma(schema.USAGE, shape=1, scale=15),
        schema.COMPLAINTS: _weighted_choice(
            sample_uniform(schema.COMPLAINTS), _poisson_pmf(mean=0.8)
        ),
        schema.LOGINS: _weighted_choice(
            sample_uniform(schema.LOGINS), _poisson_pmf(mean=8)
        ),
    }
    features_df = spark.range(n_customers).withColumns(column_exprs)
    labelled_df = features_df.withColumn(
        schema.LABEL, sample_bernoulli_label(rule_probability(), "id", seed)
    )
    typed_df = labelled_df.select(
        [col(name).cast(dtype) for name, dtype in schema.RAW_TYPES.items()]
    )
    return append_duplicate_rows(
        nullify_random_values(typed_df, NULL_RATES, seed=seed),
        DUPLICATE_ROW_COUNT,
        seed=seed,
    )


def _weighted_choice(uniform: Column, weights: Mapping[str | int, float]) -> Column:
    """Map a uniform sample between 0 and 1 to a weighted value using inverse CDF sampling."""
    total = sum(weights.values())
    index = sum(
        (uniform >= cum_weight / total).cast("int")
        for cum_weight in list(accumulate(weights.values()))[:-1]
    )
    return get(lit(list(weights)), index)


def _poisson_pmf(mean: float) -> dict[int, float]:
    """Return the Poisson PMF, truncated at eight standard deviations above the mean."""
    counts = range(math.ceil(mean + 8 * math.sqrt(mean)) + 1)
    return {
        count: math.exp(-mean) * mean**count / math.factorial(count) for count in counts
    }
