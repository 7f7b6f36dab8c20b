"""Model training on a feature table: holdout fit, cross-validation and learning curve."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, get, lit, posexplode_outer

from keepline.errors import InvalidInputError, require_columns
from keepline.model import trees
from keepline.model.boosting import FitSpec, TrainingSettings, fit_trees, place_vectors
from keepline.model.churn_model import INPUTS_COLUMN, assemble_inputs
from keepline.operators.evaluation import area_under_curve, select_model_outcomes
from keepline.operators.rows import listed
from keepline.operators.sampling import (
    StratifiedSplit,
    churner_weight,
    class_weight,
    stratified_sample,
)
from keepline.schema import FEATURES, KEY, LABEL, PROBABILITY

logger = logging.getLogger(__name__)


class Experiment:
    """Labelled rows of a stored feature table, with one train/test split and fold assignment shared by all fits.

    ``examples`` holds the table's columns plus ``split``, ``fold`` and the ``inputs`` array. All fits
    share one materialized copy of ``fit_rows`` examples.
    """

    def __init__(
        self,
        table: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        features: Sequence[str] = FEATURES,
    ):
        require_columns(table, [KEY, LABEL, *features], "the feature table")
        self.spark = table.sparkSession
        self.features = tuple(features)
        self.strata = StratifiedSplit(
            table, settings.test_share, settings.folds, settings.seed
        )
        if not any(self.strata.train_sizes.values()):
            raise InvalidInputError(
                "The feature table has no labelled rows to train on. Check the features stage."
            )
        logger.info("Split %s", self.strata.describe())
        self.examples = assemble_inputs(
            self.strata.rows.select(*table.columns, "split", "fold"), features
        )
        self.fit_rows = min(sum(self.strata.sizes.values()), settings.max_fit_rows)
        self.settings = replace(
            settings, fit_partitions=settings.partitions_for(self.fit_rows)
        )

    def fit(self) -> DataFrame:
        """Fit a model on the training split and return its node table."""
        return self._run([self._holdout_fit()])[0]

    def cross_validate(self) -> DataFrame:
        """Return the AUC of each validation fold, with the mean and standard deviation across folds."""
        return self._judge_folds(self._run(self._fold_fits()))

    def fit_and_cross_validate(self) -> tuple[DataFrame, DataFrame]:
        """Return the results of ``fit`` and ``cross_validate``, sharing passes over the data between them."""
        nodes, *fold_nodes = self._run([self._holdout_fit(), *self._fold_fits()])
        return nodes, self._judge_folds(fold_nodes)

    def learning_curve(self, nodes: DataFrame, every: int = 10) -> DataFrame:
        """Compute the weighted training loss and test AUC at intervals of ``every`` trees."""
        ensemble = trees.read_ensemble(nodes, self.features)
        stages = [*range(every, len(ensemble.trees), every), len(ensemble.trees)]
        train_df = self.examples.filter("split = 'train'").withColumn(
            "weight", class_weight(self.strata.train_sizes)
        )
        loss_df = trees.staged_losses(
            ensemble, train_df.select(INPUTS_COLUMN, LABEL, "weight"), stages
        )
        margins = posexplode_outer(
            trees.staged_margins(ensemble, INPUTS_COLUMN, stages)
        ).alias("stage", "margin")
        margins_df = self.examples.filter("split = 'test'").select(LABEL, margins)
        predictions_df = margins_df.withColumn(PROBABILITY, trees.probability("margin"))
        auc_df = area_under_curve(select_model_outcomes(predictions_df), ["stage"])
        return loss_df.join(broadcast(auc_df), "stage", "left").select(
            get(lit(stages), "stage").alias("trees"),
            expr(f"{sum(self.strata.train_sizes.values())}L AS train_rows"),
            expr(f"{sum(self.strata.test_sizes.values())}L AS test_rows"),
            col("loss").alias("train_loss"),
            col("auc").alias("test_auc"),
        )

    @cached_property
    def _vectors(self) -> DataFrame:
        fit_df = self.examples
        if self.fit_rows < sum(self.strata.sizes.values()):
            stratum_expr = f"2 * int({LABEL}) + int(split = 'test')"
            fit_df = stratified_sample(
                fit_df, self.fit_rows, stratum_expr, self.settings.seed
            )
        return place_vectors(fit_df, self.settings.fit_partitions)

    def _holdout_fit(self) -> FitSpec:
        return FitSpec("split = 'train'", churner_weight(self.strata.train_sizes))

    def _fold_fits(self) -> list[FitSpec]:
        """Return a fit spec per non-empty fold. Assignment is round-robin, so non-empty folds come first."""
        num_folds = min(self.settings.folds, max(self.strata.sizes.values()))
        if num_folds < 2:
            raise InvalidInputError(
                "Cross-validation needs labelled rows in at least two folds."
            )
        return [
            FitSpec(f"fold != {fold}", churner_weight(self.strata.sizes))
            for fold in range(1, num_folds + 1)
        ]

    def _run(self, fit_specs: Sequence[FitSpec]) -> list[DataFrame]:
        return fit_trees(self._vectors, self.features, fit_specs, self.settings)

    def _judge_folds(self, fold_nodes: Sequence[DataFrame]) -> DataFrame:
        scored_dfs = []
        for fold, nodes in enumerate(fold_nodes, start=1):
            margin = trees.margin(
                trees.read_ensemble(nodes, self.features), INPUTS_COLUMN
            )
            scored_dfs.append(
                self.examples.filter(f"fold = {fold}").withColumn(
                    PROBABILITY, trees.probability(margin)
                )
            )
        auc_df = area_under_curve(
            select_model_outcomes(reduce(DataFrame.union, scored_dfs)), ["fold"]
        )
        folds_df = listed(self.spark, "fold", range(1, self.settings.folds + 1))
        return folds_df.join(broadcast(auc_df), "fold", "left").selectExpr(
            "fold",
            f"{sum(self.strata.sizes.values())}L AS total_rows",
            f"{self.strata.sizes[1]}L AS total_churners",
            "coalesce(churners + stayers, 0) AS fold_rows",
            "coalesce(churners, 0) AS fold_churners",
            "auc",
            "avg(auc) OVER () AS mean_auc",
            "stddev_pop(auc) OVER () AS std_auc",
        )
