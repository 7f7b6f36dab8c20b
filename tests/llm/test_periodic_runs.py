"""Tests for periodic run detection against a brute-force search over all periods, using synthetic texts."""

import hashlib
import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.errors import InvalidInputError
from keepline.llm import periodic_runs
from keepline.llm.periodic_runs import (
    collapse_runs,
    find_runs,
    compute_runs,
    synchronising_set,
)
from keepline.llm.reports import build_periodic_run_report
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

nested_loops = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=9),
    lambda children: st.builds(
        lambda parts, n_repeats: (sum(parts, []) * n_repeats)[:900],
        st.lists(children),
        st.integers(1, 7),
    ),
)


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return the start, length and smallest period of every run."""
    codes = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(codes) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.r_[True, codes[period:] != codes[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            runs.setdefault((int(boundaries[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_report(doc_id, text):
    words = (text or "").encode().split()
    runs = brute_force_runs([word.hex() for word in words])
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    most_repeated_run = min(
        runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=None
    )
    return (
        doc_id,
        len(runs),
        *(
            (*most_repeated_run, 1000 * most_repeated_run[1] // most_repeated_run[2])
            if most_repeated_run
            else [None] * 4
        ),
        hashlib.sha256(
            "".join("{},{},{}\n".format(*run) for run in runs).encode()
        ).hexdigest(),
        hashlib.sha256(
            b" ".join(
                word
                for position, word in enumerate(words)
                if position not in dropped_positions
            )
        ).hexdigest(),
    )


def find_runs_by_synchronising_sets(codes, min_repeats):
    period_by_span = compute_runs(
        np.array([*codes, 99]), np.array([len(codes)]), min_repeats
    )
    return sorted(
        (start, end - start, period) for (start, end), period in period_by_span.items()
    )


def make_periodic_text(seed, period, n_words):
    return " ".join((prose(seed, period).split() * n_words)[:n_words])


@settings(deadline=None, database=None, max_examples=120)
@given(
    st.lists(nested_loops, max_size=4).map(lambda parts: sum(parts, [])),
    st.integers(3, 6),
)
def test_finds_nested_runs_regardless_of_hash_collisions(codes, min_repeats):
    expected = sorted(brute_force_runs(codes, min_repeats, 0))
    assert find_runs_by_synchronising_sets(codes, min_repeats) == expected
    with patch.object(
        periodic_runs,
        "window_hashes",
        lambda codes, size: np.zeros(len(codes) - size + 1, np.uint64),
    ):
        assert find_runs_by_synchronising_sets(codes[:150], min_repeats) == sorted(
            brute_force_runs(codes[:150], min_repeats, 0)
        )


def test_synchronising_set_is_sparse_and_locally_consistent():
    rng, scale = np.random.default_rng(0), 16
    passage = rng.integers(0, 50, 2_000)
    codes = np.concatenate([passage, np.zeros(1_000, int), passage])
    positions, _ = synchronising_set(codes, scale, [(2_000, 3_000)])
    first_positions = positions[positions <= 2_000 - 2 * scale]
    second_positions = positions[positions >= 3_000]
    assert (first_positions + 3_000).tolist() == second_positions.tolist()
    assert (
        np.diff(first_positions).max() <= scale
        and len(first_positions) < 3 * len(passage) / scale
    )
    assert not ((positions >= 2_000) & (positions <= 3_000 - 2 * scale)).any()


def test_report_matches_reference_on_edge_cases_and_scale_boundaries(spark):
    rng = random.Random(0)
    periods = [*range(1, 18), 31, 32, 33, 63, 64, 127, 128, 255, 256, 1_024]
    periodic_texts = [
        make_periodic_text(period, period, 4 * period + length_delta)
        for period in periods
        for length_delta in (-1, 0, 2)
    ]
    texts = [
        f"{prose(index, rng.randrange(3))} {text} {prose(0, index % 2)}"
        for index, text in enumerate(periodic_texts)
    ]
    texts += [
        "a a a",
        "a a a",
        "a\na\ta  a\ra a",
        "x " * 6 + "y z " * 6 + "w " * 6,
        ("ha " * 40 + "ho ") * 5,
    ]
    texts += [
        replace_random_words(make_periodic_text(1, 9, 3_000), 0, 12),
        "ha " * 9_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts)]
    actual = build_periodic_run_report(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_report(*row) for row in rows)


def test_collapse_changes_only_texts_with_periodic_runs(spark):
    cases = {
        None: None,
        "no  loop\nhere": "no  loop\nhere",
        "Go " + "on and " * 5 + "on.": "Go on and on.",
    }
    docs_df = with_conflicting_columns(documents(spark, enumerate(cases)))
    collapsed_df = collapse_runs(docs_df)
    assert collapsed_df.columns == docs_df.columns
    assert [row.text for row in sorted(collapsed_df.collect())] == list(cases.values())


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert build_periodic_run_report(documents(spark, [])).collect() == []
    with pytest.raises(InvalidInputError):
        find_runs(documents(spark, []), min_repeats=2)
