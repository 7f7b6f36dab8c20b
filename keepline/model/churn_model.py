"""The churn model and its serving artifacts: trees, category encodings, scaler and feature order."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from keepline.errors import require_columns
from keepline.functions.features import TENURE_BUCKETS, derived_features
from keepline.functions.tiers import prediction, risk_segment
from keepline.model import shapley, trees
from keepline.operators.encoding import Encoder, vocabulary_of
from keepline.schema import (
    KEY,
    PROBABILITY,
    PROFILE_COLUMNS,
    SEGMENT,
    TENURE,
    TENURE_GROUP,
    UNLIMITED,
)
from keepline.sources.storage import (
    Location,
    is_published,
    resolve_input_path,
    read_tables,
)

INPUTS_COLUMN = "inputs"
CONTRIBUTIONS_COLUMN = "contributions"

ENCODER_ARTIFACTS = {"vocabulary": "the encoders", "scaler": "the scaler"}
MODEL_ARTIFACTS = {
    **ENCODER_ARTIFACTS,
    "feature_order": "the feature order",
    "nodes": "the trees",
}
IMPORTED_ARTIFACTS = {
    "model_inputs.parquet": "the encoders, scaler and feature order",
    "model_nodes.parquet": "the trees",
}


class Substitution(NamedTuple):
    """A fallback rule: ``feature`` is treated as ``mapped_to`` in rows where ``applies`` is true."""

    feature: str
    cause: str
    mapped_to: str | None
    applies: Column


@dataclass(frozen=True)
class ChurnModel:
    """Scores rows of unencoded, unscaled features. Extra columns and column order do not matter."""

    encoder: Encoder
    ensemble: trees.Ensemble

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load the model that training published at ``path``. The training data is not needed.

        A directory without published runs is read as an externally trained model, stored as
        the two tables ``model_inputs`` and ``model_nodes``.
        """
        model_path = resolve_input_path(spark, path, "the model", made_by="train")
        if not is_published(spark, model_path):
            model_inputs_df, nodes_df = read_tables(
                spark, model_path, IMPORTED_ARTIFACTS
            ).values()
            encoder = Encoder.from_model_inputs(model_inputs_df)
        else:
            vocabulary_df, scaler_df, order_df, nodes_df = read_tables(
                spark, model_path, MODEL_ARTIFACTS
            ).values()
            features = [
                feature
                for _, feature in sorted(order_df.select("slot", "feature").collect())
            ]
            encoder = Encoder.from_tables(vocabulary_df, scaler_df, features)
        return cls(encoder, trees.read_ensemble(nodes_df, encoder.features))

    @property
    def features(self) -> tuple[str, ...]:
        return self.encoder.features

    def limited_to(self, categories: Mapping[str, Collection[str]]) -> "ChurnModel":
        """Return a copy with its vocabulary restricted to ``categories``. Other values are treated as unseen."""
        return ChurnModel(self.encoder.limited_to(categories), self.ensemble)

    def score(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Add ``inputs``, ``margin``, ``churn_probability``, ``risk_segment`` and ``prediction``."""
        return self.score_inputs(self.encoder.assemble(df, INPUTS_COLUMN, key))

    def score_customers(self, clean_df: DataFrame) -> DataFrame:
        """Add the derived features to rows of the clean table, then ``score`` them."""
        require_columns(
            clean_df, [KEY, *PROFILE_COLUMNS, UNLIMITED], "the customers to score"
        )
        return self.score(clean_df.withColumns(derived_features()))

    def score_inputs(self, df: DataFrame) -> DataFrame:
        """Like ``score``, for rows that already have an ``inputs`` array."""
        return (
            df.withColumn("margin", trees.margin(self.ensemble, INPUTS_COLUMN))
            .withColumn(PROBABILITY, trees.probability("margin"))
            .withColumns({SEGMENT: risk_segment(), "prediction": prediction()})
        )

    def substitutions(self) -> list[Substitution]:
        """Return the fallback rules used in scoring, each with a predicate matching the affected scored rows."""
        rules = []
        for slot, name in enumerate(self.features):
            if name in self.encoder.codes:
                fallback = self.encoder.codes[name].key_of(0)
                is_unseen = (col(INPUTS_COLUMN)[slot] == 0) & ~col(name).cast(
                    "string"
                ).eqNullSafe(fallback)
                rules.append(Substitution(name, "unseen", fallback, is_unseen))
        is_out_of_range = TENURE_BUCKETS.number(TENURE).isNull()
        return [
            *rules,
            Substitution(
                TENURE_GROUP, "outside_bands", TENURE_BUCKETS.labels[0], is_out_of_range
            ),
        ]

    def explain(self, scored_df: DataFrame) -> DataFrame:
        """Add ``base_value`` and a ``contributions`` array of Shapley values in feature order."""
        return scored_df.withColumns(
            {
                "base_value": lit(shapley.base_value(self.ensemble)),
                CONTRIBUTIONS_COLUMN: shapley.contributions(
                    self.ensemble, INPUTS_COLUMN
                ),
            }
        )


def load_model_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load all model tables at ``path`` for republishing. Imported models are converted to the published format."""
    model_path = resolve_input_path(spark, path, "the model", made_by="train")
    if is_published(spark, model_path):
        table_names = [
            table.rpartition("/")[2]
            for table in Location(spark, f"{model_path}/[a-z]*").matches()
        ]
        return read_tables(
            spark,
            model_path,
            dict.fromkeys(table_names, "a table of the model") | MODEL_ARTIFACTS,
        )
    model_inputs_df, nodes_df = read_tables(
        spark, model_path, IMPORTED_ARTIFACTS
    ).values()
    return {
        "vocabulary": vocabulary_of(model_inputs_df),
        "scaler": model_inputs_df.filter("size(classes) = 0").select(
            "feature", "center", "spread"
        ),
        "feature_order": model_inputs_df.select("slot", "feature"),
        "nodes": nodes_df,
    }


def assemble_inputs(encoded_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble already encoded and scaled features into the ``inputs`` array column."""
    return encoded_df.withColumn(INPUTS_COLUMN, array(*features).cast("array<double>"))


def feature_order(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Build the ``slot, feature`` table that records the order of a model's inputs."""
    return spark.range(1, numPartitions=1).select(
        posexplode(lit(list(features))).alias("slot", "feature")
    )
