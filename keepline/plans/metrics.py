"""Write and load the evaluation metrics of a scored table for the dashboard's performance page."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from keepline.errors import MissingInputError
from keepline.functions.values import ratio_or_zero
from keepline.operators.evaluation import (
    THRESHOLD_RULES,
    area_under_curve,
    class_report,
    confusion,
    confusion_counts_sql,
    select_valid_outcomes,
    roc_curve,
    count_by_score,
)
from keepline.operators.rows import unpivot_columns
from keepline.schema import OUTCOME, SCORE
from keepline.session import run_concurrently
from keepline.sources.scratch import frees_scratch, materialize
from keepline.sources.storage import (
    Location,
    resolve_input_path,
    publishing,
    read_tables,
    write_table,
)

METRIC_ARTIFACTS = {
    "summary": "the summary",
    "class_report": "the class report",
    "confusion": "the confusion counts",
    "roc_points": "the ROC curve",
}
TRAINING_ARTIFACTS = {
    "importance": "the feature importances",
    "sides": "the sizes of the train and test sides",
    "cross_validation": "the cross-validation scores",
    "settings": "the training settings",
}


def write_metrics(
    scored: DataFrame, output_dir: str, score: str = SCORE, outcome: str = OUTCOME
) -> DataFrame:
    """Write the ``METRIC_ARTIFACTS`` to a directory that is being published, and return the summary.

    Rows are first aggregated to counts per score, so no customer-level data is stored.
    """
    score_counts = materialize(
        count_by_score(select_valid_outcomes(scored, score, outcome))
    )
    confusion_struct = expr(
        f"struct({confusion_counts_sql(THRESHOLD_RULES['above'])}) AS counts"
    )
    row_count, roc_point_count, auc_df, *_ = run_concurrently(
        scored.sparkSession,
        [
            scored.count,
            lambda: write_table(
                roc_curve(score_counts), f"{output_dir}/roc_points"
            ).count(),
            lambda: area_under_curve(score_counts, also=[confusion_struct]),
            lambda: write_table(
                class_report(score_counts), f"{output_dir}/class_report"
            ),
            lambda: write_table(confusion(score_counts), f"{output_dir}/confusion"),
        ],
    )
    metrics = {
        "n_test": expr("churners + stayers"),
        "n_skipped": expr(f"{row_count}L - churners - stayers"),
        **{name: expr(name) for name in ("tn", "fp", "fn", "tp")},
        "accuracy": ratio_or_zero("tn + tp", "churners + stayers"),
        "precision": ratio_or_zero("tp", "tp + fp"),
        "recall": ratio_or_zero("tp", "tp + fn"),
        "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
        "roc_auc": expr("auc"),
        "roc_points": lit(roc_point_count),
    }
    summary = unpivot_columns(
        auc_df.select("*", "counts.*"),
        metrics,
        name_column="metric",
        value_column="metric_value",
    )
    return write_table(summary, f"{output_dir}/summary")


@frees_scratch
def run_evaluation(
    scored: DataFrame, metrics_path: str, score: str = SCORE, outcome: str = OUTCOME
) -> None:
    """Evaluate a scored table and publish the metrics."""
    with publishing(scored.sparkSession, metrics_path) as output_dir:
        write_metrics(scored, output_dir, score, outcome)


def load_metrics(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load the metrics at ``path``, either published by ``run_evaluation`` or saved with a trained model.

    Model metrics also include the ``TRAINING_ARTIFACTS``, with cross-validation scores only if it was run.
    """
    input_dir = resolve_input_path(
        spark, path, "the metrics", made_by="evaluate or train"
    )
    extra_artifacts = {
        name: description
        for name, description in TRAINING_ARTIFACTS.items()
        if Location(spark, f"{input_dir}/{name}").matches()
    }
    return read_tables(spark, input_dir, METRIC_ARTIFACTS | extra_artifacts)


def build_performance_report(metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Union a model's metrics into one table: test results, then fold scores and importances indexed by ``item_no``."""
    if missing := [
        TRAINING_ARTIFACTS[name]
        for name in ("importance", "sides", "cross_validation")
        if name not in metrics
    ]:
        raise MissingInputError(
            f"The metrics lack {', '.join(missing)}. Run the train stage with cross-validation."
        )
    fold_scores = metrics["cross_validation"]
    cv_summary = fold_scores.filter("fold = 1").selectExpr(
        "stack(2, 'cv_mean', mean_auc, 'cv_std', std_auc)"
    )
    scalar_metrics = (
        metrics["summary"]
        .filter("metric != 'n_skipped' AND metric != 'n_test'")
        .union(cv_summary)
    )
    sections = [
        scalar_metrics.selectExpr(
            "metric", "0 AS item_no", "string(NULL) AS feature", "metric_value"
        ),
        fold_scores.selectExpr("'cv_auc'", "fold", "NULL", "auc"),
        metrics["importance"].selectExpr(
            "'importance'", "importance_rank", "feature", "importance"
        ),
    ]
    split_counts = {"train": (0, 0), "test": (0, 0)}
    split_counts |= {
        row.split: (row.customers, row.churners) for row in metrics["sides"].collect()
    }
    sizes = {
        "n_train": split_counts["train"][0],
        "n_test": split_counts["test"][0],
        "test_churners": split_counts["test"][1],
    }
    return reduce(DataFrame.union, sections).withColumns(
        {name: expr(f"{size}L") for name, size in sizes.items()}
    )
