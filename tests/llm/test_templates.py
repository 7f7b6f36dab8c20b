"""Test the vectorised tokeniser against a reference regex, and template slots on synthetic sentences."""

import re
import sys
import unicodedata

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from keepline.llm.templates import NAME, NUMBER, UNIT, WORD, Template
from keepline.llm.tokens import MARKED_SCRIPTS, UNSPACED_SCRIPTS, tokenise
from tests.llm.corpora import make_edge_case_rows

UNSPACED_RANGES = "".join(
    f"{chr(first)}-{chr(last)}" for first, last in UNSPACED_SCRIPTS
)
COMBINING_MARKS = "".join(
    char
    for char in map(chr, MARKED_SCRIPTS)
    if unicodedata.category(char).startswith("M")
)
TOKEN_PATTERN = re.compile(
    rf"(?:[^\W\d_{UNSPACED_RANGES}]|[{COMBINING_MARKS}])+|[^\W\d_]|\d+(?:[.,]\d+)*|[$€£¥%°]"
)
TEXT_FRAGMENTS = [
    "a",
    "b",
    "B",
    "ß",
    "SS",
    "İ",
    "ﬁ",
    "日",
    "😀",
    "1",
    "٣",
    "कि",
    ".",
    ",",
    "$",
    "%",
    "_",
    " ",
    "\n",
    "\x00",
]


def make_template(*texts):
    tokens = tokenise(texts)
    return Template.with_slots(
        tokens,
        np.isin(tokens.stems, tokenise(["rides paid try mark met water boils"]).stems),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@example([text or "" for _, text in make_edge_case_rows()])
@example([" ".join(filter(str.isprintable, map(chr, range(sys.maxunicode + 1))))])
def test_token_values_match_iff_casefolded_tokens_match(texts):
    expected_tokens = [
        TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text)) for text in texts
    ]
    tokens = tokenise(texts)
    assert tokens.owners.tolist() == [
        doc_index
        for doc_index, doc_tokens in enumerate(expected_tokens)
        for _ in doc_tokens
    ]
    casefolded = [
        token.casefold() for doc_tokens in expected_tokens for token in doc_tokens
    ]
    assert (
        len(set(casefolded))
        == len(set(tokens.values))
        == len(set(zip(casefolded, tokens.values)))
    )


@pytest.mark.parametrize(
    "text, kinds",
    {
        "Tom rides 1,200.5 Miles.": [NAME, WORD, NUMBER, UNIT],
        "NASA paid $3, I paid Twelve euros": [
            NAME,
            WORD,
            NUMBER,
            UNIT,
            WORD,
            WORD,
            NUMBER,
            UNIT,
        ],
        "a try 1..2 3": [WORD, WORD, NUMBER, NUMBER, NUMBER],
        "5kg": [NUMBER, UNIT],
        "What boils? Water boils.": [WORD] * 4,
        "Mark met Dr. Mary Jane, Li and Mark": [NAME, WORD, NAME, NAME, WORD, NAME],
        "mary jane paid two hundred and five toy coins": [NAME, WORD, NUMBER, UNIT],
    }.items(),
)
def test_classifies_token_kinds(text, kinds):
    assert make_template(text).kinds.tolist() == kinds


WORDS = ["Dr", "Mark", "mark", "$", "5", "hundred", "and", "six", "kg", "Li", ".", "日"]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=4).map(" ".join), min_size=1))
def test_template_is_independent_of_other_texts_in_batch(texts):
    unbatched_symbols = [
        symbol for text in texts for symbol in make_template(text).symbols.tolist()
    ]
    assert make_template(*texts).symbols.tolist() == unbatched_symbols


def test_repeated_slot_values_match_short_forms_and_plurals():
    template = make_template("Ann Lee met Tom Lee. Ann paid 1 pear and Tom Lee 2 pears")
    assert template.distances_back(0, len(template.kinds)) == [
        0,
        0,
        0,
        3,
        0,
        0,
        0,
        0,
        6,
        0,
        4,
    ]
