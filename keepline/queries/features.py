"""Feature engineering and model input queries for customers and form requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, year

from keepline.functions.features import DERIVED_FEATURE_INPUTS, derived_features
from keepline.functions.values import utc_date
from keepline.operators.drift import psi_by_period
from keepline.operators.encoding import (
    Encoder,
    count_unseen,
    fit_scaler,
    fit_vocabulary,
    vocabulary_of,
)
from keepline.operators.profiling import describe_numbers
from keepline.operators.requests import deduplicate_requests, add_form_features
from keepline.operators.validation import validate_feature_table
from keepline.plans.score import partition_requests_by_validity
from keepline.queries import tables
from keepline.schema import AGE, DERIVED_FEATURES, KEY, REQUEST, SCALED_COLUMNS
from keepline.sources.scratch import new_scratch_path
from keepline.sources.storage import publish_table, read_table


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each customer's unscaled features: tenure band, usage per cost, two risk flags and engagement."""
    return (
        tables.clean(spark, folder, [KEY, *DERIVED_FEATURE_INPUTS])
        .withColumns(derived_features())
        .select(KEY, *DERIVED_FEATURES)
    )


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish the label encoding vocabulary shared by training and scoring."""
    vocabulary = fit_vocabulary(
        tables.customers(spark, folder).withColumns(derived_features())
    )
    return publish_table(vocabulary, new_scratch_path(spark, "vocabulary"))


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish the mean and scale of each standardised column."""
    scaler = fit_scaler(
        tables.clean(spark, folder, [AGE, *DERIVED_FEATURE_INPUTS]).withColumns(
            derived_features()
        )
    )
    return publish_table(scaler, new_scratch_path(spark, "scaler"))


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cleaning and feature stages, and return the stored table of encoded and scaled features."""
    return tables.build_feature_set(spark, folder).table


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that the feature table is numeric, complete and correctly scaled before training."""
    return validate_feature_table(build_features(spark, folder))


def describe_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for each standardised column to help identify long tails."""
    return describe_numbers(build_features(spark, folder), SCALED_COLUMNS)


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate requests against the allowed ranges and values, and write them partitioned by validity."""
    validated_df = partition_requests_by_validity(
        tables.read(spark, folder, "form_requests"), new_scratch_path(spark, "requests")
    )
    return validated_df.select(REQUEST, "is_valid", "violations")


def transform_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Transform requests into model inputs using the encoders and scaler saved during training."""
    encoder = Encoder.from_model_inputs(_read_model_inputs(spark, folder))
    encoded_df = encoder.transform(_build_request_features(spark, folder), key=REQUEST)
    return encoded_df.selectExpr(
        REQUEST, *[f"double({name}) AS {name}" for name in encoder.features]
    )


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unseen categories in requests, which the stored encoders map to their first class."""
    unseen_df = count_unseen(
        _build_request_features(spark, folder),
        vocabulary_of(_read_model_inputs(spark, folder)),
    )
    return unseen_df.withColumnRenamed("row_count", "requests")


def input_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for quarterly requests against the customer base."""
    baseline_df = tables.clean(spark, folder).withColumns(derived_features())
    received_date = utc_date("received_at")
    quarter = concat(year(received_date), lit("-Q"), F.quarter(received_date))
    requests_df = _build_request_features(spark, folder).withColumn(
        "request_quarter", quarter
    )
    drift_df = psi_by_period(
        baseline_df, requests_df, _read_model_inputs(spark, folder), "request_quarter"
    )
    return drift_df.withColumnRenamed("row_count", "requests")


def _read_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(
        spark,
        tables.get_table_path(folder, "model_inputs"),
        "the stored encoders and scaler",
    )


def _build_request_features(spark: SparkSession, folder: str) -> DataFrame:
    return add_form_features(
        deduplicate_requests(tables.read(spark, folder, "form_requests"))
    )
