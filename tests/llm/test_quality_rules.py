"""Test base metrics against a Python reference and the risk guarantee against exact binomial sums."""

import math
import re
from collections import Counter
from itertools import batched

import numpy as np
import pyarrow.parquet as pq
import pytest

from keepline.llm import queries
from keepline.llm.quality_rules import QualityFilter
from keepline.llm.risk_control import binomial_upper_bound, choose_level, trials_needed
from keepline.operators import lookup
from tests.llm.corpora import (
    documents,
    sort_rows,
    junk,
    make_labels_df,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    duplicate_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    failed = len(words) < 20 or 100 * repeated_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        duplicate_lines,
        repeated_words,
        failed,
    )


def test_applies_only_base_rules_without_labels(spark):
    passage = prose(1, 9)
    rows = [
        *make_edge_case_rows(),
        (1, "a\n\n \na\na \n \n<b>#\r\n<b>#\r"),
        (2, f"{passage} {prose(2, 42)} {passage}"),
        (3, f"{passage} {prose(2, 41)} {passage}"),
        (4, "x " * 9),
        (5, prose(5, 19)),
        (6, junk(6, 20)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(*row, None) for row in rows], ["lang"])
    )
    quality_filter = QualityFilter.calibrate(docs, make_labels_df(spark, []))
    expected = [reference_base_metrics(*row) for row in rows]
    assert sort_rows(quality_filter.judge(docs).collect()) == sort_rows(
        (*metrics, not metrics[-1], [], 0, 0.0) for metrics in expected
    )
    filtered_df = quality_filter.keep(docs)
    assert filtered_df.columns == docs.columns
    assert sort_rows(row[:2] for row in filtered_df.collect()) == sort_rows(
        row for row in rows if not reference_base_metrics(*row)[-1]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_per_stratum_thresholds_keep_good_documents(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    good_rows = [(i, prose(i, 60), None) for i in range(150)]
    good_rows += [(1000 + i, junk(3 * i + 1, 60), "tables") for i in range(150)]
    bad_rows = [(2000 + i, junk(i, 60), None) for i in range(30)]
    unlabelled_rows = [
        (3000, junk(1, 60), "tables"),
        (3001, junk(1, 60), None),
        (3002, prose(1, 60), "new"),
    ]
    labels = [
        *((row[0], 1) for row in good_rows),
        *((row[0], 0) for row in bad_rows),
        (1, 1),
        (2, 0),
        (3001, None),
        (None, 1),
    ]
    docs = documents(spark, good_rows + bad_rows + unlabelled_rows, ["lang"])
    quality_filter = QualityFilter.calibrate(docs, make_labels_df(spark, labels))
    assert {row.doc_id for row in quality_filter.keep(docs).collect()} == {
        row[0] for row in good_rows
    } | {3000, 3002}
    bounds = {
        row.good_labelled: row.rejection_bound
        for row in quality_filter.levels.collect()
    }
    assert bounds == pytest.approx(
        {size: 1 - (0.05 / 2) ** (1 / size) for size in (149, 150)}
    )


def test_thresholds_apply_only_to_strata_certified_by_their_own_labels(spark):
    def make_long_word_text(seed):
        return " ".join(map("".join, batched(prose(seed, 300).split(), 5)))

    min_labels = trials_needed(0.05, 0.05 / 3)
    stratum_sizes = {
        "large": 300,
        "just enough": min_labels,
        "one short": min_labels - 1,
    }
    good_rows = [
        (prose(seed, 60), stratum)
        for stratum, size in stratum_sizes.items()
        for seed in range(size)
    ]
    good_rows += [(make_long_word_text(seed), "long words") for seed in range(50)] + [
        (prose(0, 60), "copies")
    ] * 200
    bad_rows = [
        (make_long_word_text(seed), stratum)
        for stratum in [*stratum_sizes, "copies"]
        for seed in range(20)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*good_rows, *bad_rows, (make_long_word_text(0), "unseen")]
        )
    ]
    docs = documents(spark, rows, ["lang"])
    labels = make_labels_df(
        spark, enumerate([1] * len(good_rows) + [0] * len(bad_rows))
    )
    quality_filter = QualityFilter.calibrate(docs, labels)
    assert quality_filter.labels_needed == min_labels
    for (doc_id, _, stratum), actual in zip(
        rows, sorted(quality_filter.judge(docs).collect()), strict=True
    ):
        is_certified = stratum in ("large", "just enough")
        assert (
            (actual.level > 0) == is_certified == (0 < actual.rejection_bound <= 0.05)
        )
        assert actual.kept == (doc_id < len(good_rows) or not is_certified)


def test_empty_table(spark):
    docs = documents(spark, [], ["lang"])
    assert (
        QualityFilter.calibrate(docs, make_labels_df(spark, [(1, 1)]))
        .judge(docs)
        .collect()
        == []
    )


def test_query_rejects_low_quality_and_keeps_good_documents(spark, medium_tables):
    actual = queries.quality_verdicts(spark, medium_tables).collect()
    assert sort_rows(row[:7] for row in actual) == sort_rows(
        reference_base_metrics(*row) for row in read_documents(medium_tables)
    )
    label_by_id = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_tables}/labels.parquet").to_pylist()
    }
    assert all(row.kept != row.base_failed for row in actual if row.level == 0)
    calibrated_rows = [row for row in actual if not row.base_failed and row.level > 0]
    assert len(calibrated_rows) > len(actual) / 2
    pass_rates = [
        np.mean(
            [
                row.kept
                for row in calibrated_rows
                if label_by_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.1 and pass_rates[1] > 0.99


@pytest.mark.parametrize("events, trials", [(0, 10), (3, 50), (49, 50), (120, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    tail = sum(
        math.comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(events + 1)
    )
    assert tail == pytest.approx(0.01)


def test_upper_bound_matches_normal_approximation_for_large_samples():
    assert binomial_upper_bound(10**8, 10**10, 0.025) - 0.01 == pytest.approx(
        1.96 * (0.0099 / 10**10) ** 0.5, rel=1e-3
    )


def test_no_level_is_certified_below_minimum_sample_size():
    min_trials = trials_needed(0.05, 0.05)
    assert [
        choose_level([0, size], [9, 0], 0.05, 0.05).level
        for size in (min_trials - 1, min_trials)
    ] == [0, 1]


def test_chosen_level_rarely_exceeds_risk_limit():
    first_rejection_probs = [0.01] * 10 + [0.9]
    rng = np.random.default_rng(0)
    levels = [
        choose_level(
            rng.multinomial(300, first_rejection_probs), [50] * 11, 0.0499, 0.1
        ).level
        for _ in range(200)
    ]
    assert np.mean(np.array(levels) >= 5) <= 0.1
    assert np.median(levels) >= 2
