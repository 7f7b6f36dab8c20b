"""Queries for train/test splitting, model training and evaluation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepline.model.boosting import TrainingSettings
from keepline.model.churn_model import ChurnModel, feature_order
from keepline.model.explanations import rank_features_by_gain
from keepline.model.training import Experiment
from keepline.operators.churn_rates import churn_rate_by_group
from keepline.operators.requests import (
    validate_forms,
    deduplicate_requests,
    add_form_features,
    adapt_model_to_forms,
)
from keepline.operators.sampling import StratifiedSplit, add_class_weights
from keepline.plans.ingest import store_customers
from keepline.plans.metrics import load_metrics, build_performance_report
from keepline.plans.refresh import run_refresh
from keepline.plans.retrain import run_retraining
from keepline.plans.study import run_retention_study
from keepline.plans.train import run_training
from keepline.queries import tables
from keepline.schema import KEY, LABEL, PROBABILITY, REQUEST, SEGMENT
from keepline.sources.scratch import new_scratch_path
from keepline.sources.storage import read_table

logger = logging.getLogger(__name__)

STANDARD = TrainingSettings()


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, exact-size 80/20 train/test split stratified by churn label."""
    split = StratifiedSplit(_load_labels(spark, folder))
    logger.info("Split %s", split.describe())
    return split.rows.select(KEY, LABEL, "split", "class_rows", "class_test_rows")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and churn rate of the train and test sets, to verify the stratification."""
    return churn_rate_by_group(stratified_split(spark, folder), "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers to five deterministic, shuffled folds stratified by churn label."""
    return StratifiedSplit(_load_labels(spark, folder)).rows.select(
        KEY, LABEL, "fold", "class_rows"
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class weights that balance churners and non-churners in training."""
    return add_class_weights(_load_labels(spark, folder))


def train_churn_model(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Run the pipeline through training and cross-validation, and return the train and test scores."""
    result = run_training(
        spark,
        tables.build_feature_set(spark, folder).folder,
        new_scratch_path(spark, "model"),
        settings,
    )
    test_auc = lit(result.test_auc).cast("double").alias("test_auc")
    return result.scored.select(KEY, LABEL, "split", PROBABILITY, test_auc)


def saved_model_metrics(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Train a model, and load the performance page's metrics using only its saved artifacts."""
    model_path = new_scratch_path(spark, "model")
    run_training(
        spark, tables.build_feature_set(spark, folder).folder, model_path, settings
    )
    return build_performance_report(load_metrics(spark, model_path))


def cross_validated_auc(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Measure the classifier's stability with stratified five-fold cross-validation."""
    return Experiment(
        tables.build_feature_set(spark, folder).table, settings
    ).cross_validate()


def boosting_progress(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Return training loss and held-out ranking quality after every ten trees, to tune the number of trees."""
    experiment = Experiment(tables.build_feature_set(spark, folder).table, settings)
    return experiment.learning_curve(experiment.fit())


def trained_feature_importance(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Train a model and return its top 15 features by gain."""
    experiment = Experiment(tables.build_feature_set(spark, folder).table, settings)
    ranked_df = rank_features_by_gain(
        experiment.fit(), feature_order(spark, experiment.features)
    )
    return ranked_df.select("importance_rank", "feature", "importance")


def reload_and_score(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Score valid forms with a new model before and after a save/load round trip, to check serving parity."""
    model_path = new_scratch_path(spark, "model")
    features_path = tables.build_feature_set(spark, folder).folder
    trained_model = adapt_model_to_forms(
        run_training(
            spark, features_path, model_path, settings, cross_validate=False
        ).model
    )
    reloaded_model = adapt_model_to_forms(ChurnModel.load(spark, model_path))
    forms_df = add_form_features(
        validate_forms(tables.read(spark, folder, "form_requests")).filter("is_valid")
    )
    scored_df = trained_model.score(forms_df, key=REQUEST).select(
        *forms_df.columns, col(PROBABILITY).alias("probability_before")
    )
    rescored_df = reloaded_model.score(scored_df, key=REQUEST)
    # Duplicates get identical scores, so deduplicate last to avoid shuffling the form fields.
    return deduplicate_requests(
        rescored_df.select(REQUEST, KEY, "probability_before", PROBABILITY, SEGMENT)
    )


def retention_report(
    spark: SparkSession,
    folder: str,
    settings: TrainingSettings = STANDARD,
    cross_validate: bool = False,
) -> DataFrame:
    """Run the full retention study, and return the campaign impact at each threshold on held-out customers."""
    output_path = new_scratch_path(spark, "study")
    features_path = tables.build_feature_set(spark, folder).folder
    paths = features_path, f"{output_path}/model", f"{output_path}/report"
    return run_retention_study(spark, *paths, settings, cross_validate=cross_validate)[
        "thresholds"
    ]


def refresh_from_exports(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Run the full pipeline on the CSV exports, and return each customer's risk under the new model."""
    lines_path = tables.get_table_path(folder, "export_lines")
    return run_refresh(
        spark,
        lines_path,
        new_scratch_path(spark, "refresh"),
        settings,
        read_lines=read_table,
    )


def retrain_and_promote(
    spark: SparkSession, folder: str, settings: TrainingSettings = STANDARD
) -> DataFrame:
    """Retrain on the base and later exports, and score all customers with the better of the new and stored models."""
    root = new_scratch_path(spark, "retraining")
    store_customers(tables.raw(spark, folder), f"{root}/customers")
    return run_retraining(
        tables.read(spark, folder, "export_lines"),
        f"{root}/customers",
        folder,
        root,
        settings,
    )


def _load_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tables.customers(spark, folder, [LABEL])
