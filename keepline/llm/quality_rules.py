"""Heuristic quality filters with thresholds calibrated to bound the false rejection rate.

Two base rules are fixed: a document needs at least 20 words, and at most 30% of them may be in repeated windows.
Every other rule has a grid of thresholds from lenient to strict, indexed by a shared level. The grid is fixed
before any label is seen, so every labelled document can serve as holdout data. Each stratum gets the level with
the fewest misclassifications among those whose exact binomial bound on false rejection is within the limit.

Each stratum is calibrated on its own labels only, since text that is low quality in one language can be normal
in another. A stratum with too few labels stays at level 0, where only the base rules apply.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    struct,
    to_json,
    udf,
    when,
    xxhash64,
)

from keepline.llm.arrays import values_of
from keepline.llm.documents import get_valid_labels, row_as_struct, text_or_empty
from keepline.llm.risk_control import LevelChoice, choose_level, trials_needed
from keepline.operators.lookup import join_lookup, materialize_and_check_broadcast
from keepline.sources.scratch import materialize, materialize_and_count

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
NUM_LEVELS = 32

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
COUNT_COLUMNS = [
    *BASE_COUNT_COLUMNS,
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_stutters",
]
BASE_REJECT_CONDITION = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
)

_CHOICE_SCHEMA = (
    "level int, good_rejected long, good_labelled long, rejection_bound double"
)
_CERTIFICATE_COLUMNS = ["level", "rejection_bound"]


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the count ratio ``part / whole`` exceeds the threshold for its level."""

    name: str
    part: str
    whole: str
    lenient: float
    strict: float

    @property
    def cutoffs(self) -> list[float]:
        """The threshold for each level, starting at level 1."""
        return np.geomspace(self.lenient, self.strict, NUM_LEVELS).tolist()

    def first_level(self) -> Column:
        """Return the lowest level at which the rule rejects a document, or ``NUM_LEVELS + 1`` if it never does."""
        cutoffs_sql = ", ".join(f"{cutoff}D" for cutoff in self.cutoffs)
        return expr(
            f"1 + size(filter(array({cutoffs_sql}), cutoff -> {self.part} <= cutoff * {self.whole}))"
        )


RULES = (
    Rule("symbols", "n_symbols", "word_chars", 0.5, 0.02),
    Rule("punctuation", "n_punctuation", "word_chars", 0.8, 0.12),
    Rule("capitals", "n_capitals", "word_chars", 0.9, 0.15),
    Rule("stutter", "n_stutters", "n_words", 0.9, 0.15),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.95, 0.5),
    Rule("word_length", "word_chars", "n_words", 60, 12),
)


@dataclass(frozen=True)
class QualityFilter:
    """A set of quality rules with a calibrated strictness level per stratum.

    ``levels`` has one row per labelled stratum, with ``stratum`` and the fields of ``LevelChoice``. A stratum is
    at level 0 if it has fewer than ``labels_needed`` good labels or is missing from the table.
    """

    rules: Sequence[Rule]
    strata: Sequence[str]
    levels: DataFrame
    labels_needed: int

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        strata: Sequence[str] = ("lang",),
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
        rules: Sequence[Rule] = RULES,
    ) -> "QualityFilter":
        """Calibrate the levels on all documents whose ``quality`` is labelled 1 (good) or 0 (bad).

        With the given ``confidence``, Bonferroni-corrected to hold across all strata, the rules reject at most
        ``max_false_rejection`` of the good documents that pass the base rules. Null is treated as its own
        stratum. Null and conflicting labels are ignored. Duplicate texts count as one trial, since they
        pass or fail together.
        """
        holdout = _join_counts_with_labels(docs, labels, strata).filter(
            f"NOT ({BASE_REJECT_CONDITION})"
        )
        trials = holdout.select(
            "stratum",
            "label",
            "text_hash",
            _first_rejecting_level(rules).alias("level"),
        ).distinct()
        label_counts = trials.groupBy("stratum", "level").agg(
            expr("sum(label) AS good"), expr("sum(1 - label) AS bad")
        )
        level_counts = collect_list(struct("level", "good", "bad")).alias("cells")
        # Strata too small to pass any test do not consume the error budget.
        is_testable = (
            f"int(good >= {trials_needed(max_false_rejection, 1 - confidence)})"
        )
        by_stratum = label_counts.groupBy("stratum").agg(
            level_counts, F.sum("good").alias("good")
        )
        by_stratum, n_testable = materialize_and_count(by_stratum, is_testable)
        alpha = (1 - confidence) / max(1, n_testable)

        @udf(returnType=_CHOICE_SCHEMA, useArrow=True)
        def choose_level_udf(level_counts: list) -> LevelChoice:
            good_counts = [0] * (NUM_LEVELS + 1)
            bad_counts = [0] * (NUM_LEVELS + 1)
            for row in level_counts:
                good_counts[row["level"] - 1], bad_counts[row["level"] - 1] = (
                    row["good"],
                    row["bad"],
                )
            return choose_level(good_counts, bad_counts, max_false_rejection, alpha)

        levels = materialize(
            by_stratum.select(
                "stratum", choose_level_udf("cells").alias("choice")
            ).select("stratum", "choice.*")
        )
        return cls(rules, strata, levels, trials_needed(max_false_rejection, alpha))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and calibrated ``broken_rules``.

        ``level`` is the level of the row's stratum, and ``rejection_bound`` is the certified upper bound on the
        stratum's false rejection rate at that level. Both are 0 where only the base rules apply.

        Null or empty text has counts of 0 and fails the base rules. A ratio equal to its threshold passes. Rows are
        evaluated independently, regardless of id. Extra columns are dropped, and empty input gives empty output.
        """
        violations = [
            when(rule.first_level() <= col("level"), rule.name) for rule in self.rules
        ]
        evaluated = self._judged(docs, col("doc_id")).withColumn(
            "broken_rules", array_compact(array(*violations))
        )
        return evaluated.select(
            "doc_id",
            *BASE_COUNT_COLUMNS,
            "base_failed",
            "kept",
            "broken_rules",
            *_CERTIFICATE_COLUMNS,
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass both the base rules and the calibrated rules."""
        return (
            self._judged(docs, row_as_struct(docs)).filter("kept").select("document.*")
        )

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        stratified = docs.select(
            passthrough_col,
            "text",
            _stratum(self.strata),
            xxhash64("doc_id").alias("spread"),
        )
        certified_levels = self.levels.filter("level > 0").select(
            "stratum", *_CERTIFICATE_COLUMNS
        )
        with_levels = join_lookup(
            stratified, certified_levels, "stratum", ["spread"]
        ).fillna(0, _CERTIFICATE_COLUMNS)
        with_counts = _with_counts(with_levels).withColumn(
            "base_failed", expr(BASE_REJECT_CONDITION)
        )
        return with_counts.withColumn(
            "kept",
            ~col("base_failed") & (_first_rejecting_level(self.rules) > col("level")),
        )


def _stratum(strata: Sequence[str]) -> Column:
    return to_json(array(*[col(name).cast("string") for name in strata])).alias(
        "stratum"
    )


def _first_rejecting_level(rules: Sequence[Rule]) -> Column:
    return array_min(array(*[rule.first_level() for rule in rules]))


def _join_counts_with_labels(
    docs: DataFrame, labels: DataFrame, strata: Sequence[str]
) -> DataFrame:
    """Broadcast the labels if small enough, else compute the counts before joining. Neither path shuffles text."""
    valid_labels, can_broadcast = materialize_and_check_broadcast(
        get_valid_labels(labels, "quality")
    )
    texts = docs.select(
        "doc_id", "text", xxhash64("text").alias("text_hash"), _stratum(strata)
    )
    if can_broadcast:
        return _with_counts(texts.join(broadcast(valid_labels), "doc_id"))
    return _with_counts(texts).join(valid_labels, "doc_id")


def _with_counts(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the counts in ``COUNT_COLUMNS``."""

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def text_counts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_text_counts(text) for text in values_of(batch)],
            pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]),
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate the call in filters on its result.
    counts = text_counts.asNondeterministic()(text_or_empty().cast("binary"))
    return texts.withColumn("text", counts).select("*", "text.*").drop("text")


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count_chars(characters: str) -> int:
        return len(text) - len(text.translate(None, characters.encode()))

    return (
        len(words),
        len(text.decode()) - count_chars(string.whitespace),
        count_chars(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(string.ascii_uppercase),
        count_chars(string.punctuation),
        sum(map(operator.eq, words, words[1:])),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated windows, using prefix doubling to assign an id to each distinct window."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    first_positions: dict[bytes, int] = {}
    ngram_ids = np.fromiter(
        map(first_positions.setdefault, words, range(len(words))), np.int64
    )
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        distinct, ngram_ids = np.unique(
            ngram_ids[:-step] * len(words) + ngram_ids[step:], return_inverse=True
        )
        if len(distinct) == len(ngram_ids):
            return 0
        width += step
    return int(
        np.convolve(
            np.bincount(ngram_ids)[ngram_ids] > 1, np.ones(REPEAT_WINDOW, bool)
        ).sum()
    )
