"""Test word-level and byte-level substring deduplication against brute-force window counts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from keepline.llm import lempel_ziv, queries
from keepline.llm.arrays import find_true_ranges
from keepline.llm.lempel_ziv import (
    Factor,
    ReferenceBlock,
    find_repeated_words,
    remove_repeated_words,
)
from keepline.llm.suffix_array import (
    build_lcp_array,
    find_repeated_bytes,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"aaaaaaa", b"\0", b"\xff"]), min_size=1
).map(b"".join)
no_deadline = hypothesis_settings(deadline=None, database=None)


def brute_force_repeats(rows, split, window):
    """Yield each row's ID, unit count, removed count, removed spans and units not covered by a repeated window."""
    texts = [split((text or "").encode()) for _, text in rows]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                mask[start : start + window] = True
        yield doc_id, len(text), int(mask.sum()), find_true_ranges(mask), [
            unit for unit, is_repeated in zip(text, mask) if not is_repeated
        ]


def expected_words(rows, window):
    results = brute_force_repeats(rows, lambda data: tuple(data.split()), window)
    return sort_rows((*row, b" ".join(retained).decode()) for *row, retained in results)


def expected_bytes(rows, window):
    return sort_rows(
        (*row, bytes(retained))
        for *row, retained in brute_force_repeats(rows, bytes, window)
    )


def collect_sorted(df):
    return sort_rows(
        (*row[:3], [tuple(span) for span in row.spans], row[4]) for row in df.collect()
    )


REMOVERS = [
    (remove_repeated_words, expected_words, 35),
    (remove_repeated_bytes, expected_bytes, 400),
]


@pytest.mark.parametrize("remove, expected, window", REMOVERS)
def test_matches_brute_force_on_edge_cases_and_injected_repeats(
    spark, remove, expected, window
):
    passage = prose(1, 90)
    long_text = prose(9006, 30_000)
    rows = [
        *make_edge_case_rows(),
        (1, f"{prose(2, 40)} {passage} {prose(3, 40)}"),
        (2, f"{passage}\n\n{prose(4, 10)}"),
        (3, f"{prose(5, 80)} {prose(6, 30)} {prose(5, 80)}"),
        (4, "é " * 300),
        (5, long_text[7_000:70_000]),
        (6, prose(7, 100)[:300]),
        (7, prose(7, 100)[300:]),
        (8, prose(7, 100)),
    ]
    assert collect_sorted(
        remove(with_conflicting_columns(documents(spark, rows)))
    ) == expected(rows, window)


@pytest.mark.parametrize("remove, expected, window", REMOVERS)
def test_finds_all_repeats_with_skewed_anchors(spark, remove, expected, window):
    passage, original = prose(1, 90), prose(2, 250)
    rows = [
        (i, f"{prose(100 + i, 9)} {passage} {prose(300 + i % 50, 70)}")
        for i in range(70)
    ]
    rows += [(100 + i, replace_random_words(original, i % 35, 2)) for i in range(40)]
    rows += [
        (200 + i, f"{prose(500 + i, 20)} {'ha ' * (30 + 5 * i)}") for i in range(30)
    ]
    rows += [(300, prose(3, 100))] * 40
    assert collect_sorted(remove(documents(spark, rows), crowd=8)) == expected(
        rows, window
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []


def test_queries_hash_deduplicated_text(spark, small_tables):
    rows = read_documents(small_tables)
    word_rows = [
        (*row, hashlib.sha256(retained.encode()).hexdigest())
        for *row, _, retained in expected_words(rows, 35)
    ]
    assert sort_rows(
        queries.substring_dedup(spark, small_tables).collect()
    ) == sort_rows(word_rows)
    byte_rows = [
        (*row, len(spans), hashlib.sha256(retained).hexdigest())
        for *row, spans, retained in expected_bytes(rows, 400)
    ]
    assert sort_rows(
        queries.suffix_array_dedup(spark, small_tables).collect()
    ) == sort_rows(byte_rows)


@no_deadline
@given(repetitive_bytes)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    sorted_suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in suffix_array] == sorted_suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert build_lcp_array(text, suffix_array).tolist() == expected_lcp


@no_deadline
@given(st.lists(repetitive_bytes, min_size=1, max_size=5), st.integers(1, 6))
def test_flags_repeats_and_marks_all_but_one_copy_redundant(segments, window):
    segments = [segment.ljust(window, b"c") for segment in segments]
    ngrams = [
        segment[start : start + window]
        for segment in segments
        for start in range(len(segment) - window + 1)
    ]
    word_segments = [[bytes([byte]) for byte in segment] for segment in segments]
    for repeated, redundant in (
        find_repeated_bytes(segments, window),
        find_repeated_words(word_segments, window),
    ):
        assert repeated.tolist() == [ngrams.count(ngram) > 1 for ngram in ngrams]
        assert sorted(
            ngram for ngram, is_redundant in zip(ngrams, redundant) if not is_redundant
        ) == sorted(set(ngrams))


def test_lz_parse_takes_longest_factor_and_checks_its_boundary():
    segments = [
        text.split() for text in (b"a b c x", b"a b c d y", b"z c d e", b"a b c d e")
    ]
    last_segment_factors = [
        factor
        for factor in ReferenceBlock(segments, 3).long_factors()
        if factor.start >= 13
    ]
    assert last_segment_factors == [
        Factor(start=13, source=4, length=4),
        Factor(start=15, source=10, length=3),
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        lempel_ziv,
        "window_hashes",
        lambda words, window: np.zeros(len(words) - window + 1),
    )
    repeated, _ = find_repeated_words([b"a b c d".split(), b"x y b c d".split()], 3)
    assert repeated.tolist() == [False, True, False, False, True]
