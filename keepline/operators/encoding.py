"""Fit and apply the label encoding and standard scaling that turn features into model inputs."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from keepline.errors import require_columns
from keepline.functions.values import percentage, quoted, translate
from keepline.operators.lookup import (
    MAX_INLINE_ENTRIES,
    InlineLookup,
    Lookup,
    TableLookup,
)
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import aggregate_to_rows, cast_to_strings, unpivot_columns
from keepline.schema import ENCODED_COLUMNS, FEATURES, KEY, SCALED_COLUMNS
from keepline.sources.scratch import materialize


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str] = ENCODED_COLUMNS
) -> DataFrame:
    """Return ``feature, category, code``, indexing each column's distinct values from 0 in code point order."""
    categories_df = unpivot_columns(
        df, cast_to_strings(columns), name_column="feature", value_column="category"
    )
    ranked_df = OrderedRows(
        categories_df.filter("category IS NOT NULL").distinct(),
        ["category"],
        ["feature"],
    ).numbered("place")
    return ranked_df.selectExpr("feature", "category", "int(place - 1) AS code")


def fit_scaler(df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS) -> DataFrame:
    """Return ``feature, n, center, spread``: each column's count, mean and population stddev (1 if constant)."""
    stat_structs = []
    for name in columns:
        quoted_col = quoted(name)
        is_constant = f"min({quoted_col}) = max({quoted_col})"
        stat_structs.append(
            struct(
                lit(name).alias("feature"),
                expr(f"count({quoted_col}) AS n"),
                expr(
                    f"IF({is_constant}, double(min({quoted_col})), avg({quoted_col})) AS center"
                ),
                expr(f"IF({is_constant}, 1D, stddev_pop({quoted_col})) AS spread"),
            )
        )
    return aggregate_to_rows(df, stat_structs)


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder holding the ordered ``features``, category ``codes`` and ``scaling`` parameters.

    Features with neither codes nor scaling pass through unchanged.
    """

    features: tuple[str, ...]
    codes: Mapping[str, Lookup]
    scaling: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def from_tables(
        cls,
        vocabulary: DataFrame,
        scaler: DataFrame,
        features: Sequence[str] = FEATURES,
    ) -> "Encoder":
        """Build an encoder from the stored results of ``fit_vocabulary`` and ``fit_scaler``.

        Only the first codes of each feature are collected to the driver. Larger vocabularies use a table lookup.
        """
        entries_by_feature: dict[str, dict[str, int]] = {
            name: {} for name in ENCODED_COLUMNS if name in features
        }
        for row in vocabulary.filter(f"code <= {MAX_INLINE_ENTRIES}").collect():
            entries_by_feature.setdefault(row.feature, {})[row.category] = row.code
        codes = {
            name: _build_lookup(vocabulary, name, entries)
            for name, entries in entries_by_feature.items()
        }
        return cls(
            tuple(features),
            codes,
            {row.feature: (row.center, row.spread) for row in scaler.collect()},
        )

    @classmethod
    def from_model_inputs(cls, model_inputs: DataFrame) -> "Encoder":
        """Build an encoder from a table with one row per feature: ``feature, slot, classes, center, spread``."""
        truncated_df = model_inputs.withColumn(
            "classes", F.slice("classes", 1, MAX_INLINE_ENTRIES + 1)
        )
        rows = sorted(truncated_df.collect(), key=lambda row: row.slot)
        vocabulary = vocabulary_of(model_inputs)
        codes = {
            row.feature: _build_lookup(
                vocabulary,
                row.feature,
                {category: code for code, category in enumerate(row.classes)},
            )
            for row in rows
            if row.classes
        }
        scaling = {
            row.feature: (row.center, row.spread) for row in rows if not row.classes
        }
        return cls(tuple(row.feature for row in rows), codes, scaling)

    def limited_to(self, allowed_values: Mapping[str, Collection[str]]) -> "Encoder":
        """Return a copy with each feature in ``allowed_values`` restricted to the given small set of categories."""
        restricted_codes = {
            name: self.codes[name].limited_to(allowed_values[name])
            for name in self.codes
            if name in allowed_values
        }
        return replace(self, codes={**self.codes, **restricted_codes})

    def transform(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """Replace the features with their encoded and scaled values. Unseen or null categories get code 0."""
        joined_df, feature_exprs = self._inputs(df, key)
        return joined_df.withColumns(feature_exprs).select(df.columns)

    def assemble(self, df: DataFrame, output: str, key: str = KEY) -> DataFrame:
        """Add the model inputs as an array column in training order, leaving the feature columns unchanged."""
        joined_df, feature_exprs = self._inputs(df, key)
        return joined_df.select(
            *df.columns,
            array(*feature_exprs.values()).cast("array<double>").alias(output),
        )

    def _inputs(self, df: DataFrame, key: str) -> tuple[DataFrame, dict[str, Column]]:
        require_columns(df, self.features, "the rows to encode")
        feature_exprs = {}
        for name in self.features:
            if name in self.codes:
                df, code = self.codes[name].find(df, name, spread_by=[key])
                feature_exprs[name] = coalesce(code, lit(0))
            elif name in self.scaling:
                mean, stddev = (
                    f"double('{x!r}')" if x is not None else "double(NULL)"
                    for x in self.scaling[name]
                )
                feature_exprs[name] = expr(f"({quoted(name)} - {mean}) / {stddev}")
            else:
                feature_exprs[name] = expr(quoted(name))
        return df, feature_exprs


def vocabulary_of(model_inputs: DataFrame) -> DataFrame:
    """Explode the ``classes`` column of ``model_inputs`` into the format returned by ``fit_vocabulary``."""
    return model_inputs.selectExpr("feature", "posexplode(classes) AS (code, category)")


def count_unseen(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count out-of-vocabulary values, including nulls, and report the category they silently fall back to."""
    fallbacks = dict(
        vocabulary.filter("code = 0").select("feature", "category").collect()
    )
    if not fallbacks:
        columns = "feature string, category string, row_count bigint, share_pct double, mapped_to string"
        return df.sparkSession.createDataFrame([], columns)
    categories_df = unpivot_columns(
        df,
        cast_to_strings(list(fallbacks)),
        name_column="feature",
        value_column="category",
    )
    counts_df = materialize(
        categories_df.groupBy("feature", "category").agg(expr("count(*) AS row_count"))
    )
    total_rows = counts_df.selectExpr(f"sum(row_count) div {len(fallbacks)}").scalar()
    unseen_df = counts_df.join(
        vocabulary, ["feature", "category"], "left_anti"
    ).withColumn("all_rows", total_rows)
    return unseen_df.select(
        "feature",
        "category",
        "row_count",
        percentage("row_count", "all_rows").alias("share_pct"),
        translate("feature", fallbacks).alias("mapped_to"),
    )


def _build_lookup(
    vocabulary: DataFrame, feature: str, collected_entries: Mapping[str, int]
) -> Lookup:
    if len(collected_entries) <= MAX_INLINE_ENTRIES:
        return InlineLookup(collected_entries)
    return TableLookup(
        vocabulary.filter(col("feature") == feature).select("category", "code")
    )
