"""Training stage: fit, evaluate and save a model from the feature table."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepline.model.boosting import TrainingSettings
from keepline.model.churn_model import ChurnModel, feature_order
from keepline.model.explanations import rank_features_by_gain
from keepline.model.training import Experiment
from keepline.model.trees import read_ensemble
from keepline.operators.churn_rates import churn_rate_by_group
from keepline.operators.encoding import Encoder
from keepline.plans.features import read_features
from keepline.plans.metrics import write_metrics
from keepline.schema import LABEL, OUTCOME, PROBABILITY
from keepline.sources.scratch import frees_scratch, materialize
from keepline.sources.storage import publishing, write_tables

logger = logging.getLogger(__name__)


class Trained(NamedTuple):
    """The in-memory trained model, its scores for the train and test splits, and its test ROC AUC."""

    model: ChurnModel
    scored: DataFrame
    test_auc: float | None


def training_source(features_dir: str, settings: TrainingSettings) -> str:
    """Return the lineage string recorded with a model."""
    return f"{features_dir} with {settings}"


def _materialize_scores(held_out: DataFrame) -> DataFrame:
    """Materialize the test scores so Spark does not score both splits to evaluate the valid-probability filter."""
    return materialize(held_out.select(PROBABILITY, OUTCOME))


@frees_scratch
def run_training(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    settings: TrainingSettings = TrainingSettings(),
    cross_validate: bool = True,
    store_test: Callable[[DataFrame], DataFrame] = _materialize_scores,
) -> Trained:
    """Fit on the train split, evaluate on the test split, and publish the model with its metrics.

    The encoders and scaler are saved with the trees, so ``ChurnModel.load`` needs no other artifacts.
    ``store_test`` receives the scored test rows, and the metrics are computed from the DataFrame it returns.
    """
    features = read_features(spark, features_path)
    experiment = Experiment(features.table, settings)
    feature_order_df = feature_order(spark, experiment.features)
    artifacts = {
        "vocabulary": features.vocabulary,
        "scaler": features.scaler,
        "feature_order": feature_order_df,
    }
    if cross_validate:
        artifacts["nodes"], artifacts["cross_validation"] = (
            experiment.fit_and_cross_validate()
        )
    else:
        artifacts["nodes"] = experiment.fit()
    artifacts["importance"] = rank_features_by_gain(
        artifacts["nodes"], feature_order_df
    )
    artifacts["sides"] = churn_rate_by_group(experiment.examples, "split")
    params = {**asdict(experiment.settings), "fit_rows": experiment.fit_rows}
    artifacts["settings"] = spark.range(1, numPartitions=1).select(
        [lit(params[name]).alias(name) for name in params]
    )

    encoder = Encoder.from_tables(
        features.vocabulary, features.scaler, experiment.features
    )
    model = ChurnModel(encoder, read_ensemble(artifacts["nodes"], experiment.features))
    scored = model.score_inputs(experiment.examples)
    with publishing(
        spark, model_path, training_source(features.folder, settings)
    ) as output_dir:
        write_tables(artifacts, output_dir)
        held_out = store_test(
            scored.filter("split = 'test'").withColumnRenamed(LABEL, OUTCOME)
        )
        summary = write_metrics(held_out, output_dir, PROBABILITY)
    metrics = dict(summary.collect())
    logger.info("Trained %d trees. On the test side: %s", settings.trees, metrics)
    return Trained(model, scored, metrics["roc_auc"])
