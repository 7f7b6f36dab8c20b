"""Loaders for the queries' input tables, each stored in the given folder as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepline.model.churn_model import ChurnModel
from keepline.operators.cleaning import clean_customers, deduplicate_customers
from keepline.operators.evaluation import select_valid_outcomes
from keepline.plans.clean import run_cleaning
from keepline.plans.features import FeatureSet, run_features
from keepline.schema import CLEAN_COLUMNS
from keepline.sources.scratch import new_scratch_path
from keepline.sources.storage import read_table


def get_table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_table(
        spark, get_table_path(folder, table_name), f"the table {table_name}"
    )


def raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw customer export, including duplicates."""
    return read(spark, folder, "subscribers")


def customers(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each customer's first raw record, optionally limited to the key and ``columns``."""
    return deduplicate_customers(raw(spark, folder), columns)


def clean(
    spark: SparkSession, folder: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the given ``columns`` of the clean table without writing it."""
    return clean_customers(raw(spark, folder), columns)


def load_model_and_clean_table(
    spark: SparkSession, folder: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> tuple[ChurnModel, DataFrame]:
    """Return the stored model and the clean table. The model is loaded first to fail fast if it is missing."""
    return ChurnModel.load(spark, folder), clean(spark, folder, columns)


def build_feature_set(spark: SparkSession, folder: str) -> FeatureSet:
    """Run the cleaning and feature stages."""
    clean_path = new_scratch_path(spark, "clean")
    run_cleaning(spark, get_table_path(folder, "subscribers"), clean_path)
    return run_features(spark, clean_path, new_scratch_path(spark, "features"))


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read each customer's score from the external legacy scorer, with the outcome observed later."""
    return read(spark, folder, "legacy_scores")


def load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the legacy scores that are valid for evaluation."""
    return select_valid_outcomes(scores(spark, folder))
