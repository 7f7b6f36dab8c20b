"""Evaluate how well the external (legacy) scorer predicted churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keepline.functions.rules import rule_probability
from keepline.operators import evaluation
from keepline.operators.economics import compare_scores
from keepline.operators.sketches import estimate_auc
from keepline.plans.metrics import load_metrics, run_evaluation
from keepline.queries import tables
from keepline.schema import CITY, KEY, NETWORK, PLAN, PROBABILITY, SCORE
from keepline.sources.scratch import new_scratch_path


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix at a threshold of 0.5, using both ``>`` and ``>=``."""
    return evaluation.confusion(tables.load_outcomes(spark, folder))


def class_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus their averages and the overall accuracy."""
    return evaluation.class_report(tables.load_outcomes(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC."""
    return evaluation.area_under_curve(tables.load_outcomes(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ROC AUC to within 0.001 in a single pass with constant memory, for frequent checks."""
    return estimate_auc(tables.load_outcomes(spark, folder))


def roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC curve, dropping redundant points."""
    return evaluation.roc_curve(tables.load_outcomes(spark, folder))


def precision_recall_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at every threshold, to weigh wasted offers against missed churners."""
    return evaluation.precision_recall_curve(tables.load_outcomes(spark, folder))


def metrics_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Write the metrics for the dashboard's performance page, and return the summary read back from storage."""
    output_path = new_scratch_path(spark, "metrics")
    run_evaluation(tables.scores(spark, folder), output_path)
    return load_metrics(spark, output_path)["summary"]


def auc_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC per quarter, to show when the scorer needs retraining."""
    return evaluation.auc_per_quarter(tables.load_outcomes(spark, folder))


def performance_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics by city, plan and network, to find groups where the scores are unreliable."""
    outcomes = tables.load_outcomes(spark, folder).join(
        tables.customers(spark, folder), KEY
    )
    return evaluation.metrics_by_group(outcomes, [CITY, PLAN, NETWORK])


def compare_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the legacy scorer, stored model and rules on the same customers, by performance and campaign value."""
    model, clean = tables.load_model_and_clean_table(spark, folder)
    outcomes = model.score_customers(
        clean.join(tables.load_outcomes(spark, folder), KEY)
    )
    scorers = {
        "legacy": col(SCORE),
        "stored_model": col(PROBABILITY),
        "rule": rule_probability(),
    }
    return compare_scores(outcomes, scorers)
