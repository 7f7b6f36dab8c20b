"""Feature engineering stage: build the feature table, encoders and scaler from the clean table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from keepline.functions.features import derived_features
from keepline.model.churn_model import ENCODER_ARTIFACTS
from keepline.operators.encoding import Encoder, fit_scaler, fit_vocabulary
from keepline.plans.clean import resolve_clean_path, read_clean
from keepline.schema import CLEAN_COLUMNS, KEY
from keepline.session import run_concurrently
from keepline.sources.csv_files import write_csv
from keepline.sources.scratch import frees_scratch
from keepline.sources.storage import (
    resolve_input_path,
    publishing,
    read_tables,
    write_table,
)

logger = logging.getLogger(__name__)


class FeatureSet(NamedTuple):
    """The feature table and the fitted artifacts used to build it, published together in ``folder``."""

    folder: str
    table: DataFrame
    vocabulary: DataFrame
    scaler: DataFrame


@frees_scratch
def run_features(
    spark: SparkSession,
    clean_path: str,
    features_path: str,
    csv_path: str | None = None,
) -> FeatureSet:
    """Derive, encode and scale the features of every customer, and export a CSV copy if ``csv_path`` is given.

    The table is built with the vocabulary and scaler read back from storage, to avoid training/serving skew.
    """
    source_path = resolve_clean_path(spark, clean_path)
    unencoded = (
        read_clean(spark, source_path)
        .select(*CLEAN_COLUMNS)
        .withColumns(derived_features())
    )
    with publishing(spark, features_path, source_path) as output_dir:
        vocabulary, scaler = run_concurrently(
            spark,
            [
                lambda: write_table(
                    fit_vocabulary(unencoded), f"{output_dir}/vocabulary"
                ),
                lambda: write_table(fit_scaler(unencoded), f"{output_dir}/scaler"),
            ],
        )
        encoded = Encoder.from_tables(vocabulary, scaler).transform(unencoded)
        null_counts = Observation()
        null_count_exprs = [
            expr(f"count_if({name} IS NULL) AS {name}") for name in encoded.columns
        ]
        table = write_table(
            encoded.observe(null_counts, *null_count_exprs), f"{output_dir}/table"
        )
    if csv_path:
        write_csv(table, csv_path)

    if columns_with_nulls := {
        name: count for name, count in null_counts.get.items() if count
    }:
        logger.warning("Nulls in the feature table: %s", columns_with_nulls)
    if non_numeric_columns := [
        field.name
        for field in table.drop(KEY).schema
        if not isinstance(field.dataType, NumericType)
    ]:
        logger.warning(
            "Columns of the feature table that are not numeric: %s",
            ", ".join(non_numeric_columns),
        )
    return FeatureSet(output_dir, table, vocabulary, scaler)


def read_features(spark: SparkSession, features_path: str) -> FeatureSet:
    """Read the latest feature set published by ``run_features``."""
    input_dir = resolve_input_path(
        spark, features_path, "the feature table", made_by="features"
    )
    return FeatureSet(
        input_dir,
        **read_tables(
            spark, input_dir, {"table": "the feature table", **ENCODER_ARTIFACTS}
        ),
    )
