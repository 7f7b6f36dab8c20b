"""Tests for benchmark decontamination, using synthetic questions injected into documents."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from keepline.llm import queries
from keepline.llm.decontamination import drop_contaminated, find_contamination
from keepline.llm.templates import NAME, WORD, Template, classify_token_roles
from keepline.llm.tokens import CAPITALISED, tokenise
from keepline.operators import lookup
from tests.llm import word_problems
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)

RIDE_TEMPLATE = "{} rides {} {} to meet {} at the old mill, and then turns back. How far does {} ride in all?"
QUESTION = RIDE_TEMPLATE.format("Tom", 12, "km", "Ann", "Tom")
LONG = prose(1, 60)
SHORT = "Why is the deep sea salty?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, LONG),
    (3, SHORT),
    (4, None),
    (5, ""),
    (6, "one"),
    (7, LONG),
    (8, "1 2 3 4 5 6 7 8 9 10"),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_flags_contaminated_documents_and_ignores_near_misses(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    cases = {
        QUESTION: (True, False, [1]),
        QUESTION.upper().replace(" ", " \n"): (True, False, [1]),
        RIDE_TEMPLATE.format("Mei", "seven", "miles", "Olu", "Mei"): (True, True, [1]),
        RIDE_TEMPLATE.format("Mei", "3.5", "m", "Olu", "Olu"): (False, False, []),
        RIDE_TEMPLATE.format("Mei", "many", "horses", "nobody", "Mei"): (
            True,
            True,
            [1],
        ),
        RIDE_TEMPLATE.format("Mei", "many", "horses", "nobody", "she"): (
            False,
            False,
            [],
        ),
        replace_random_words(LONG, 0, 2): (True, False, [2, 7]),
        " ".join(LONG.split()[20:33]): (True, False, [2, 7]),
        " ".join(LONG.split()[20:32]): (False, False, []),
        SHORT.lower(): (True, False, [3]),
        "Why is the deep sea blue?": (False, False, []),
        "9 8 7 6 5 4 3 2 1 0": (False, False, []),
    }
    rows = [
        (doc_id, f"{prose(100 + doc_id, 30)} {text} {prose(200, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    actual = sorted(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
    )
    assert [
        (row.contaminated, row.reparameterised, row.item_ids) for row in actual
    ] == list(cases.values())
    assert actual[0].leaked_tokens == len(QUESTION.split())


def test_detects_reparameterised_questions_with_many_slots(spark):
    money_template = "{} has ${} and {} ${}. Who has more money left?"
    mean_template = "Find the mean of {}"
    numbers = "3 5 7 9 11 13 15 17 19 21"
    other_numbers = "2 4 6 8 10 12 14 16 18 20"
    items = [
        (1, money_template.format("Tom", 12, "Ann", 7)),
        (2, mean_template.format(numbers)),
        (3, LONG),
    ]
    cases = {
        money_template.format("Mei", 30, "Olu", 9): (True, 13, True, [1]),
        mean_template.format(other_numbers): (True, 14, True, [2]),
        mean_template.format(f"{numbers} {other_numbers}"): (True, 14, False, [2]),
        f"{other_numbers} {numbers}": (False, 0, False, []),
        f"a total of {other_numbers} {numbers}": (False, 0, False, []),
        f"{' '.join(LONG.split()[20:29])} {other_numbers}": (False, 0, False, []),
    }
    rows = [
        (doc_id, f"{prose(100 + doc_id, 30)} {text} {prose(200, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    assert [
        row[1:] for row in sorted(find_contamination(docs_df, benchmark_df).collect())
    ] == list(cases.values())
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    ) == [3, 4, 5]


def test_item_ids_include_all_leaked_items_and_exclude_phrase_only_overlaps(spark):
    words, other_item = LONG.split(), prose(2, 30)
    nested_item = " ".join(words[20:30])
    overlapping_item = f"{' '.join(words[40:49])} {prose(3, 20)}"
    items = [
        (0, overlapping_item),
        (1, LONG),
        (2, LONG),
        (3, nested_item),
        (4, other_item),
    ]
    rows = [
        (1, LONG),
        (2, nested_item),
        (3, " ".join(words[:9] + other_item.split()[:9])),
    ]
    actual = sorted(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, items)
        ).collect()
    )
    assert [row.item_ids for row in actual] == [[1, 2, 3], [3], [1, 2, 4]]


def test_matches_short_unspaced_and_reparameterised_items(spark):
    apples_template = "{0} has {2} apples and gives {3} apples to {1}. How many apples does {0} have left?"
    pens_template = "{} lends {} 3 pens, and then {} lends {} 5 more. How many pens do {} and {} hold together?"
    chinese_template = "小明有{}个苹果，他给了小红{}个苹果，小明还剩几个苹果？"
    border_template = "{} is the capital city of the country that lies north of {}"
    items = [
        "Who wrote Anna Karenina?",
        chinese_template.format(12, 5),
        apples_template.format("Tom", "Ann", 12, 5),
    ]
    items += [
        "What is the capital of France?",
        pens_template.format(*["Tom", "Ann"] * 3),
        border_template.format("What", "Spain"),
    ]
    items += ["Quark", "What is the square root of 144?", "Einstein was born in 1879."]
    cases = {
        "Who wrote Anna Karenina?": [0],
        "Who wrote Madame Bovary?": [],
        f"题目是{chinese_template.format(12, 5)}请回答": [1],
        chinese_template.format("二十五", 9): [1],
        "小明有12个朋友，他每天都去学校上课。": [],
        apples_template.format("Mary Jane", "Li Wei", 30, 9): [2],
        apples_template.format("Mei", "Dr. O'Neil", "twenty five", "twenty-one"): [2],
        apples_template.format("Mei", "Olu", 30, 9).lower(): [2],
        f"try yourself {apples_template.format('mary jane', 'olu', 9, 9)}": [2],
        apples_template.format("Mei", "Olu", 30, 9)
        .replace("apples", "toy cars")
        .upper(): [2],
        apples_template.format("Mei", "Mei", 30, 9): [],
        apples_template.format("Mei", "Olu", 30, 9).replace("apples", "pears", 1): [],
        "Jakarta is the capital of Indonesia.": [],
        border_template.format("Paris", "Spain"): [],
        border_template.format("What", "Costa Rica"): [5],
        pens_template.format(*["Mei", "Olu"] * 3): [4],
        pens_template.format("Mei", "Olu", "Mei", "Olu", "Sam", "Ida"): [],
        pens_template.format("Mei", "Olu", "Mei", "Olu", "Olu", "Mei"): [],
        "a quark": [6],
        "What is the square root of eighty-one?": [7],
        "Curie was born in 1867.": [],
    }
    rows = [
        (doc_id, f"{prose(100 + doc_id, 30)} {text} {prose(200, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    actual = sorted(
        find_contamination(
            documents(spark, rows), make_benchmark_df(spark, enumerate(items))
        ).collect()
    )
    assert dict(zip(cases, (row.item_ids for row in actual))) == cases
    assert [row.contaminated for row in actual] == list(map(bool, cases.values()))


def reference_forms(items, texts):
    """Yield the verbatim and slotted templates of each text as lists of (symbol, kind, slot value) tuples."""
    tokens = tokenise(items)
    _, is_counted, is_named = classify_token_roles(tokens)
    role_masks = ~is_counted & ~tokens.have(CAPITALISED), is_counted, is_named
    plain_freq, counted_freq, named_freq = (
        Counter(tokens.stems[mask]) for mask in role_masks
    )
    ordinary_stems = [
        stem
        for stem in plain_freq
        if plain_freq[stem] > max(named_freq[stem], 4 * counted_freq[stem])
    ]
    for text_tokens in (tokenise([text]) for text in texts):
        templates = Template.verbatim(text_tokens), Template.with_slots(
            text_tokens, np.isin(text_tokens.stems, ordinary_stems)
        )
        yield [
            list(
                zip(
                    template.symbols.tolist(),
                    template.kinds,
                    template.fillings(0, len(template.kinds)),
                )
            )
            for template in templates
        ]


def plainly_leaks(doc, item, verbatim):
    """Check for a leak by brute force, trying every alignment and comparing all slot pairs in each passage."""
    window_size = min(8, len(item)) if verbatim else 8
    for offset in range(-len(item), len(doc)):
        pairs = list(zip(item[max(0, -offset) :], doc[max(0, offset) :]))
        match_mask = "".join(
            "=" if item_token[0] == doc_token[0] else " "
            for item_token, doc_token in pairs
        )
        window_mask = re.sub(
            f"={{{window_size},}}", lambda run: "#" * len(run[0]), match_mask
        )
        for passage in re.finditer(r"#+(?:[^#]{1,3}#+)*", window_mask):
            matched = [
                pair
                for pair, marker in zip(pairs[passage.start() :], passage[0])
                if marker == "#"
            ]
            slots = [
                (item_token[1], item_token[2], doc_token[2])
                for item_token, doc_token in matched
                if item_token[1] != WORD
            ]
            is_consistent = all(
                (
                    left[2] == right[2]
                    if left[1] == right[1]
                    else left[2] != right[2] or right[0] != NAME
                )
                for left, right in combinations(slots, 2)
            )
            if (
                len(matched) >= min(13, len(item))
                and is_consistent
                and (verbatim or len(matched) - len(slots) >= 3)
            ):
                return True
    return False


@pytest.fixture(scope="module")
def planted(spark):
    items = word_problems.make_benchmark_items()
    cases = word_problems.generate_labelled_documents()
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    return (
        items,
        cases,
        sorted(
            find_contamination(
                docs_df, make_benchmark_df(spark, enumerate(items))
            ).collect()
        ),
    )


def test_item_ids_match_brute_force_reference(planted):
    items, cases, actual = planted
    templates_by_item = list(reference_forms(items, items))
    for doc_templates, row in zip(
        reference_forms(items, [text for text, _ in cases[::3]]), actual[::3]
    ):
        is_leaked = [
            any(map(plainly_leaks, doc_templates, item_templates, [True, False]))
            for item_templates in templates_by_item
        ]
        assert row.item_ids == np.flatnonzero(is_leaked).tolist(), cases[row.doc_id]


def test_recall_and_false_positive_rate_on_injected_questions(planted):
    _, cases, actual = planted
    flags_by_kind = {kind: [] for _, kind in cases}
    for (_, kind), row in zip(cases, actual):
        flags_by_kind[kind].append(row.contaminated)
    rates = {kind: np.mean(flags) for kind, flags in flags_by_kind.items()}
    assert all(
        rate >= 0.9 if kind in word_problems.LEAK_TRANSFORMS else rate <= 0.02
        for kind, rate in rates.items()
    ), rates


def test_drops_only_contaminated_rows_among_edge_cases(spark):
    split_item_rows = [(1, "Why is the"), (2, "deep sea salty?")]
    contaminated_rows = [
        (9007, QUESTION),
        (None, LONG),
        (None, LONG),
        (3, f"{prose(3, 30_000)} {SHORT}"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, make_edge_case_rows() + split_item_rows + contaminated_rows
        ).orderBy("doc_id")
    )
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [*BENCHMARK_ITEMS, (None, SHORT)]),
        min_item_tokens=2,
    )
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(
        make_edge_case_rows() + split_item_rows
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, False, 0, False, [])]


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    def normalise(text):
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = [
        normalise(text)
        for text in pq.read_table(f"{medium_tables}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    texts = {doc_id: normalise(text) for doc_id, text in read_documents(medium_tables)}
    expected = {
        doc_id: any(item.strip() in text for item in items)
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, medium_tables).collect()
    } == expected
