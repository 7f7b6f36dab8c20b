"""Vectorised tokenisation into hashes and the trait flags that ``templates`` uses to distinguish words from slots.

A token is a run of letters, a run of digits with single periods or commas as separators, a unit symbol, or one
character of a script written without spaces. Tokenisation and hashing operate on code point arrays to avoid
creating a Python object per token.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keepline.llm.arrays import HASH_MULTIPLIER

# Bit flags for a token's spelling, its preceding delimiters and its membership in the word lists below.
DIGITS, CAPITALISED, UNSPACED, AFTER_LINE, AFTER_COMMA, AFTER_STOP = (
    2**bit for bit in range(6)
)
NUMERAL, LARGE_NUMERAL, CONJUNCTION, MEASURE, CURRENCY, COMMON, PRONOUN, TITLE = (
    2**bit for bit in range(6, 14)
)
BREAKS = AFTER_LINE | AFTER_COMMA | AFTER_STOP

UNIT_SIGNS = "$€£¥%°"
# Common units of length, mass, volume, time, money and data.
UNITS = """
    mm cm m km ft inch inches foot feet yard mile meter metre centimeter centimetre kilometer kilometre
    acre hectare mg g kg lb oz gram kilogram ounce pound ton tonne ml l liter litre cup pint quart gallon h hr min sec
    second minute hour day week month year mph kph cent dollar euro peso rupee rupiah yen usd eur percent degree
    kb mb gb tb byte volt watt kw kwh joule calorie
""".split()
PRONOUNS = "he she him her his hers himself herself"

WORD_LISTS = {
    NUMERAL: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
        seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety dozen half
        零 一 二 两 三 四 五 六 七 八 九 十 百 千 万 亿""",
    LARGE_NUMERAL: "hundred thousand million billion",
    CONJUNCTION: "and",
    MEASURE: " ".join([*UNIT_SIGNS, *UNITS, *(f"{unit}s" for unit in UNITS)]),
    CURRENCY: "$ € £ ¥",
    # English function words and task or operation keywords. These are never slots, even if capitalised or after a number.
    COMMON: f"""{PRONOUNS} a an the this that these those each every all both some any no not other another such
        i you it we they me us them my your its our their there here nobody somebody someone everyone nothing s t
        what which who whom whose when where why how is are was were be been has have had do does did can could
        should would must and or but if then so than because while although since until unless as also now only
        about after at before between by during for from in into of off on out over per through to under up with
        without many much more most less fewer few times plus minus divided equals first next last later yesterday today
        answer assume calculate choose compute consider convert determine evaluate explain find given let problem
        prove question show simplify solve suppose write""",
    PRONOUN: PRONOUNS,
    TITLE: "mr mrs ms dr prof",
}

# Thai and Lao, Myanmar, Khmer, Japanese kana, and Chinese characters.
UNSPACED_SCRIPTS = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)
# Unicode blocks whose combining marks are accents and vowel signs, and therefore part of a word.
MARKED_SCRIPTS = range(0x300, 0xE00)

_LETTER, _SIGN, _POINT, _SMALL = (2**bit for bit in range(6, 10))
# Process text in chunks that end at whitespace to keep the per-character arrays small.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,32768}\S*", re.DOTALL)


class Tokens(NamedTuple):
    """Parallel arrays of each token's source text index, hash, stem hash (without a plural "s") and trait flags."""

    owners: np.ndarray
    values: np.ndarray
    stems: np.ndarray
    traits: np.ndarray

    def have(self, traits: int) -> np.ndarray:
        """Return a mask of the tokens that have any of the given trait flags."""
        return self.traits & traits != 0


def tokenise(texts: Sequence[str]) -> Tokens:
    """Tokenise one or more texts. Token hashes ignore case, Unicode compatibility forms and punctuation."""
    # Prepend a sentence terminator so that each text's first token starts a sentence.
    padded_texts = [f"! {unicodedata.normalize('NFKC', text)} " for text in texts]
    scanned_chunks = [
        _scan_tokens(chunk[0], chunk.start())
        for chunk in _TEXT_CHUNK_PATTERN.finditer("".join(padded_texts))
    ]
    starts, hashes, stems, traits, break_positions, break_flags = map(
        np.concatenate, zip(*scanned_chunks)
    )
    text_offsets = np.searchsorted(
        starts,
        np.cumulative_sum([len(text) for text in padded_texts], include_initial=True),
    )

    next_token_idx = np.searchsorted(starts, break_positions)
    np.bitwise_or.at(
        traits,
        next_token_idx[next_token_idx < len(starts)],
        break_flags[next_token_idx < len(starts)],
    )
    traits |= _LISTED_TRAITS.take(pc.index_in(hashes, _LISTED).fill_null(len(_LISTED)))
    return Tokens(
        np.repeat(np.arange(len(texts)), np.diff(text_offsets)), hashes, stems, traits
    )


def _scan_tokens(text: str, offset: int = 0) -> tuple[np.ndarray, ...]:
    """Return token start offsets, hashes, stem hashes and spelling flags, followed by delimiter positions and flags."""
    code_points = _to_code_points(text)
    flags = _FLAGS.take(code_points, mode="clip")
    flags[1:-1][
        (flags[1:-1] & _POINT != 0) & (flags[:-2] == DIGITS) & (flags[2:] == DIGITS)
    ] = DIGITS
    break_positions = np.flatnonzero(flags & BREAKS != 0)
    break_flags = flags[break_positions] & BREAKS
    char_classes = flags & (_LETTER | DIGITS | _SIGN | UNSPACED)
    is_start = (np.diff(char_classes, prepend=np.uint16(0)) != 0) | (
        char_classes & (_SIGN | UNSPACED) != 0
    )

    token_char_idx = np.flatnonzero(char_classes != 0)
    code_points = code_points[token_char_idx]
    flags = flags[token_char_idx]
    starts = np.flatnonzero(is_start[token_char_idx])
    traits = flags[starts] & (DIGITS | CAPITALISED | UNSPACED)
    flags[starts] = 0
    is_all_caps = (
        np.bitwise_or.reduceat(flags, starts) & (CAPITALISED | _SMALL) == CAPITALISED
    )
    traits[is_all_caps] = 0

    casefolded = _to_code_points(code_points.tobytes().decode("utf-32-le").casefold())
    lengths = np.add.reduceat(_FOLDED_LENGTHS.take(code_points), starts, dtype=np.int64)
    return (
        offset + token_char_idx[starts],
        *_hash_tokens(casefolded, lengths),
        traits,
        offset + break_positions,
        break_flags,
    )


def _hash_tokens(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash concatenated tokens by summing their (position, code point) hashes, with and without a trailing "s"."""
    last_indices = np.cumsum(lengths) - 1
    starts = last_indices + 1 - lengths
    char_hashes = (
        (np.arange(len(code_points)) - np.repeat(starts, lengths)) << 32 | code_points
    ).view(np.uint64)
    for _ in range(3):
        char_hashes *= np.uint64(HASH_MULTIPLIER)
        char_hashes ^= char_hashes >> np.uint64(32)
    token_hashes = np.add.reduceat(char_hashes, starts)
    return token_hashes, token_hashes - char_hashes[last_indices] * (
        (code_points[last_indices] == ord("s")) & (lengths > 2)
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of flags and case-folded lengths by code point. Only the first four Unicode planes have letters."""
    characters = np.arange(4 * 2**16, dtype=np.uint32).view("U1")
    flags = np.where(np.strings.isalnum(characters), _LETTER, AFTER_STOP).astype(
        np.uint16
    )
    flags[
        [
            code_point
            for code_point in MARKED_SCRIPTS
            if unicodedata.category(chr(code_point)).startswith("M")
        ]
    ] = _LETTER
    for first, last in UNSPACED_SCRIPTS:
        flags[first : last + 1] = np.where(
            flags[first : last + 1] == _LETTER, UNSPACED, 0
        )
    flags[np.strings.isdecimal(characters)] = DIGITS
    overrides = {
        UNIT_SIGNS: _SIGN,
        ".": _POINT | AFTER_STOP,
        ",": _POINT | AFTER_COMMA,
        "\r\n": AFTER_LINE,
        " -'’": 0,
    }
    for symbols, flag in overrides.items():
        flags[_to_code_points(symbols)] = flag
    flags[np.strings.isupper(characters)] |= CAPITALISED
    flags[np.strings.islower(characters)] |= _SMALL
    is_cased = np.strings.istitle(characters) | (flags & _SMALL != 0)
    folded_lengths = np.ones(len(characters), np.uint8)
    folded_lengths[is_cased] = [
        len(character.casefold()) for character in characters[is_cased]
    ]
    return flags, folded_lengths


def _build_word_trait_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes of the words in ``WORD_LISTS`` and their trait flags, with a trailing 0 for unlisted words."""
    traits_by_hash: Counter[int] = Counter()
    for trait, words in WORD_LISTS.items():
        traits_by_hash.update(dict.fromkeys(_scan_tokens(words)[1].tolist(), trait))
    return pa.array(list(traits_by_hash), pa.uint64()), np.array(
        [*traits_by_hash.values(), 0], np.uint16
    )


_FLAGS, _FOLDED_LENGTHS = _build_character_tables()
_LISTED, _LISTED_TRAITS = _build_word_trait_lookup()
