"""Rank retention offers by their predicted effect on churn."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    col,
    explode,
    expr,
    first,
    lit,
    row_number,
    size,
    when,
)

from keepline.errors import InvalidInputError, require_columns
from keepline.model.churn_model import ChurnModel
from keepline.schema import BUNDLE, KEY, LABEL, PLAN, PROBABILITY, WALLET


class Offer(NamedTuple):
    """An offer for customers whose ``column`` equals ``before``. Accepting it sets the column to ``after``."""

    name: str
    column: str
    before: str | int
    after: str | int


OFFERS = (
    Offer("bundle_trial", BUNDLE, "No", "Yes"),
    Offer("wallet_link", WALLET, "No", "Yes"),
    Offer("to_postpaid", PLAN, "Prabayar", "Pascabayar"),
    Offer("to_hybrid", PLAN, "Prabayar", "Hybrid"),
)


def rank_offers(
    clean_df: DataFrame, model: ChurnModel, offers: Sequence[Offer] = OFFERS
) -> DataFrame:
    """Rank each non-churned customer's eligible offers by comparing what-if scores with their baseline score.

    Returns one row per customer and eligible offer. ``offer_rank`` is 1 for the offer that lowers the log-odds most,
    with ties broken by name. That offer is flagged ``is_best`` only if the log-odds decrease. Derived features are
    recomputed from the changed value. The results are model predictions, not evidence of a causal effect.

    All scenarios are scored in one pass, and only their ids and scores are shuffled.
    """
    require_columns(
        clean_df,
        [LABEL, *(offer.column for offer in offers)],
        "the customers to make offers to",
    )
    if len({offer.name for offer in offers}) < len(offers):
        raise InvalidInputError("Every offer needs a name of its own.")
    eligible_offers = array_compact(
        array(
            *[when(col(offer.column) == offer.before, offer.name) for offer in offers]
        )
    )
    eligible_df = clean_df.filter(f"NOT {LABEL} <=> 1").filter(
        size(eligible_offers) > 0
    )
    scenarios_df = eligible_df.withColumn(
        "offer",
        explode(array_prepend(eligible_offers.cast("array<string>"), lit(None))),
    )
    for name, column, _, new_value in offers:
        scenarios_df = scenarios_df.withColumn(
            column, when(col("offer") == name, new_value).otherwise(col(column))
        )

    baseline_first_window = Window.partitionBy(KEY).orderBy("offer")
    score_changes_df = model.score_customers(scenarios_df).select(
        KEY,
        "offer",
        first(PROBABILITY).over(baseline_first_window).alias(PROBABILITY),
        col(PROBABILITY).alias("offer_probability"),
        (col("margin") - first("margin").over(baseline_first_window)).alias(
            "margin_change"
        ),
    )
    return (
        score_changes_df.filter("offer IS NOT NULL")
        .withColumn(
            "offer_rank",
            row_number().over(
                Window.partitionBy(KEY).orderBy("margin_change", "offer")
            ),
        )
        .withColumn("is_best", expr("offer_rank = 1 AND margin_change < 0"))
    )
