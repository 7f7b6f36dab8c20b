"""Text templates that keep literal words and replace each number, name and unit with a typed slot.

- A *number* consists of digits or number words. "Two hundred and five" and "3 million" are one slot each.
- A *unit* is what a number counts, such as kilometres or apples. A currency sign is treated as following its number.
- A *name* is a word capitalised mid-sentence, or any word not marked as ordinary by the caller. Capitalisation alone
  therefore does not make a sentence's first word a name, and lowercase names are still detected. "Mary Jane" and
  "Dr. Li" are one slot each. An item mentioned without its number is also treated as a name.

"He", "she" and their inflections are normalised to one literal word, because they change along with the names.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from keepline.llm import tokens as trait
from keepline.llm.tokens import Tokens

WORD, NUMBER, NAME, UNIT = range(4)
# A slot value also matches a prefix or suffix of up to this many tokens, e.g. "Mary Jane" matches "Mary".
MAX_SHORT_FORM = 4

_NUMERALS = trait.NUMERAL | trait.LARGE_NUMERAL


@dataclass(frozen=True)
class Template:
    """Concatenated text templates. Each position has a kind, a match symbol and the ``tokens`` between two ``edges``."""

    tokens: Tokens
    edges: np.ndarray
    kinds: np.ndarray
    symbols: np.ndarray

    @classmethod
    def verbatim(cls, tokens: Tokens) -> "Template":
        """Build a template with no slots, treating every token as a literal."""
        return cls(
            tokens,
            np.arange(len(tokens.values) + 1),
            np.zeros(len(tokens.values), np.uint8),
            tokens.values,
        )

    @classmethod
    def with_slots(cls, tokens: Tokens, ordinary: np.ndarray) -> "Template":
        """Build a template with typed slots. ``ordinary`` indexes the tokens that are ordinary words."""
        is_unknown = np.ones(len(tokens.values), bool)
        is_unknown[ordinary] = False
        tokens = _move_signs_after_numbers(tokens)
        is_number, follows_number, is_name = classify_token_roles(tokens)
        is_capitalised = tokens.have(trait.CAPITALISED)
        is_measure = tokens.have(trait.MEASURE)
        text_token_keys = tokens.values[is_capitalised] + tokens.owners[
            is_capitalised
        ].astype(np.uint64)
        is_name[is_capitalised] = np.isin(
            text_token_keys, text_token_keys[is_name[is_capitalised]]
        )
        is_name_or_unit = (
            (is_name | follows_number | is_measure | is_unknown)
            & ~is_number
            & ~tokens.have(trait.COMMON)
        )

        kinds = np.zeros(len(is_name_or_unit), np.uint8)
        kinds[is_number], kinds[is_name_or_unit] = NUMBER, NAME
        kinds[is_name_or_unit & follows_number & (is_measure | ~is_capitalised)] = UNIT
        continues_slot = is_number & _lag_flags(is_number) & ~tokens.have(trait.DIGITS)
        continues_slot |= (
            is_name_or_unit
            & _lag_flags(is_name_or_unit)
            & (_lag_flags(is_capitalised) | ~is_capitalised)
        )
        follows_title = _lag_flags(tokens.have(trait.TITLE)) & (
            np.diff(tokens.owners, prepend=-1) == 0
        )
        starts = np.flatnonzero(
            ~continues_slot | (tokens.have(trait.BREAKS) & ~follows_title)
        )

        kinds = kinds[starts]
        is_literal = (kinds == WORD) & ~tokens.have(trait.PRONOUN)[starts]
        return cls(
            tokens,
            np.append(starts, len(is_name_or_unit)),
            kinds,
            np.where(is_literal, tokens.values[starts], kinds),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the source text for each position."""
        return self.tokens.owners[self.edges[:-1]]

    @cached_property
    def is_character(self) -> np.ndarray:
        """A mask of the positions that hold characters rather than words, because their script has no spaces."""
        return self.tokens.have(trait.UNSPACED)[self.edges[:-1]]

    def fillings(self, start: int, stop: int) -> list[tuple[int, ...]]:
        """Return the stem hashes at each position in ``[start, stop)``."""
        offsets = self.edges[start : stop + 1]
        stems = self.tokens.stems[offsets[0] : offsets[-1]].tolist()
        return [
            tuple(stems[begin:end])
            for begin, end in pairwise((offsets - offsets[0]).tolist())
        ]

    def distances_back(self, start: int, stop: int) -> list[int]:
        """Return each slot's distance to its value's previous occurrence in the range, or 0 for new values and literals.

        If these distances match, two instances of a template differ only by a one-to-one renaming (Baker,
        "Parameterized Pattern Matching", 1996).
        """
        distances = [0] * (stop - start)
        if self.kinds[start:stop].any():
            last_word_pos = {}
            last_slot_pos = {}
            last_form_pos = {}
            for pos, (kind, value) in enumerate(
                zip(self.kinds[start:stop].tolist(), self.fillings(start, stop))
            ):
                if kind == WORD:
                    last_word_pos[value] = pos
                    continue
                sizes = range(1, min(len(value), MAX_SHORT_FORM + 1))
                forms = [
                    value,
                    *(value[:size] for size in sizes),
                    *(value[-size:] for size in sizes),
                ]
                prev_pos = max(
                    last_form_pos.get(value, -1),
                    *(last_slot_pos.get(form, -1) for form in forms)
                )
                # An ordinary word is a slot only after a number, so units must also match its literal occurrences.
                prev_pos = (
                    max(prev_pos, last_word_pos.get(value, -1))
                    if kind == UNIT
                    else prev_pos
                )
                distances[pos] = pos - prev_pos if prev_pos >= 0 else 0
                last_slot_pos[value] = pos
                last_form_pos.update(dict.fromkeys(forms, pos))
        return distances


def classify_token_roles(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three masks: tokens that are part of a number, that follow one, and that are capitalised mid-sentence."""
    is_number = tokens.have(trait.DIGITS | _NUMERALS)
    is_connector = (
        tokens.have(trait.CONJUNCTION)
        & _lag_flags(tokens.have(trait.LARGE_NUMERAL))
        & ~tokens.have(trait.BREAKS)
    )
    is_number[:-1] |= is_connector[:-1] & (
        tokens.traits[1:] & (trait.NUMERAL | trait.BREAKS) == trait.NUMERAL
    )
    follows_number = _lag_flags(is_number) & ~tokens.have(
        trait.AFTER_COMMA | trait.AFTER_STOP
    )
    return (
        is_number,
        follows_number,
        tokens.have(trait.CAPITALISED)
        & ~tokens.have(trait.AFTER_LINE | trait.AFTER_STOP),
    )


def _lag_flags(flags: np.ndarray) -> np.ndarray:
    """Return the previous token's flag for each token, or False for the first."""
    return np.concatenate([[False], flags])[:-1]


def _move_signs_after_numbers(tokens: Tokens) -> Tokens:
    """Reorder "$12" to "12 $" so that it has the same template as "12 euros"."""
    is_leading_sign = tokens.have(trait.CURRENCY) & ~(
        _lag_flags(tokens.have(trait.DIGITS)) & ~tokens.have(trait.BREAKS)
    )
    sign_indices = np.flatnonzero(
        is_leading_sign[:-1] & (tokens.traits[1:] == trait.DIGITS)
    )
    values, stems, traits = (column.copy() for column in tokens[1:])
    for column in (values, stems):
        column[sign_indices], column[sign_indices + 1] = (
            column[sign_indices + 1],
            column[sign_indices],
        )
    traits[sign_indices], traits[sign_indices + 1] = (
        traits[sign_indices] & trait.BREAKS | trait.DIGITS,
        trait.MEASURE,
    )
    return Tokens(tokens.owners, values, stems, traits)
