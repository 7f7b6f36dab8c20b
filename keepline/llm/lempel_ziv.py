"""Remove repeated word sequences using relative Lempel-Ziv parsing.

Each document is factorized against every reference block it shares an anchor with; no other block can
contain a factor as long as a window (see ``repeats``). Within a block, a piece is matched against all
preceding text, including its own earlier words. Parsing is greedy, and a factor of at least one window
marks both its copy and its source as duplicate spans. A greedy factor boundary can fall inside another
repeat, so windows that span the end of each factor are also checked.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keepline.llm.arrays import find_run_starts, window_hashes
from keepline.llm.repeats import HOT_KEY_THRESHOLD, WORDS, remove_repeats

WINDOW_WORDS = 35
FIRST_COMPARED_WORDS = 256


class Factor(NamedTuple):
    """A back-reference: the ``length`` words at offset ``start`` match those at offset ``source``."""

    start: int
    source: int
    length: int


def remove_repeated_words(
    docs: DataFrame, window: int = WINDOW_WORDS, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the
    original input, and all occurrences are removed, including the first. Nothing is removed from texts shorter
    than a window. Returns each row's ``doc_id``, ``n_words``, ``n_removed``, removed ``spans`` (zero-based,
    end-exclusive word offsets) and ``kept_text`` (the remaining words joined by single spaces).

    Null text is treated as empty. Each row is a separate document regardless of its ID, so all windows of a
    duplicate row count as repeats. Other columns are dropped, and empty input produces an empty result.
    """
    deduplicated_df = remove_repeats(docs, WORDS, window, find_repeated_words, crowd)
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "string(kept) AS kept_text",
    )


def find_repeated_words(
    pieces: list[list[bytes]], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows inside a long factor or its source, and windows inside the factor itself."""
    block = ReferenceBlock(pieces, window)
    is_copy, is_source = np.zeros((2, len(block.words)), bool)
    for start, source, length in block.long_factors():
        is_copy[start : start + length - window + 1] = True
        is_source[source : source + length - window + 1] = True
    return (is_copy | is_source)[block.window_starts], is_copy[block.window_starts]


class ReferenceBlock:
    """Concatenated, dictionary-encoded pieces, with an index from each window to earlier ones with the same hash."""

    def __init__(self, pieces: list[list[bytes]], window: int):
        self.window = window
        self.words = (
            pa.array(chain.from_iterable(pieces), pa.binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = [len(piece) for piece in pieces]
        self._edges = np.cumulative_sum(lengths, include_initial=True).tolist()
        self._room = np.repeat(self._edges[1:], lengths) - np.arange(len(self.words))
        self.window_starts = np.flatnonzero(self._room >= window)

        hashes = window_hashes(self.words, window)[self.window_starts]
        order = np.argsort(hashes, kind="stable")
        bucket_starts = find_run_starts(hashes[order])
        self._index = self.window_starts[order]
        self._bucket_start, self._own_entry = np.zeros((2, len(self.words)), np.int64)
        self._bucket_start[self._index] = np.repeat(
            bucket_starts, np.diff(bucket_starts, append=len(order))
        )
        self._own_entry[self._index] = np.arange(len(order))
        self._hits = np.append(
            np.flatnonzero(self._own_entry > self._bucket_start), len(self.words)
        )

    def long_factors(self) -> Iterator[Factor]:
        """Yield greedy factors of at least one window, each followed by the matches that span its end."""
        for position, end in pairwise(self._edges):
            while factor := self._first_factor(position, end):
                yield factor
                position = factor.start + factor.length
                while factor := self._first_factor(
                    factor.start + factor.length - self.window + 1, position
                ):
                    yield factor

    def _first_factor(self, start: int, end: int) -> Factor | None:
        """Find the first long factor starting in ``[start, end)``, skipping literals (no earlier hash match) in bulk."""
        while (start := int(self._hits[self._hits.searchsorted(start)])) < end:
            factor = self._longest_match(start)
            if factor.length >= self.window:
                return factor
            start += 1
        return None

    def _longest_match(self, start: int) -> Factor:
        """Find the longest earlier match. After each attempt, prune candidates that also differ at the mismatch offset."""
        candidates = self._index[self._bucket_start[start] : self._own_entry[start]]
        best = Factor(start, start, 0)
        while len(candidates):
            source = int(candidates[0])
            candidates = candidates[1:]
            length = self._common_length(start, source)
            if length > best.length:
                best = Factor(start, source, length)
            if best.length == self._room[start]:
                break
            candidates = candidates[self._room[candidates] > best.length]
            candidates = candidates[
                self.words[candidates + length] == self.words[start + length]
            ]
        return best

    def _common_length(self, start: int, source: int) -> int:
        max_length = int(min(self._room[start], self._room[source]))
        n_matched = 0
        while n_matched < max_length:
            end = min(max_length, 2 * n_matched + FIRST_COMPARED_WORDS)
            mismatches = (
                self.words[start + n_matched : start + end]
                != self.words[source + n_matched : source + end]
            )
            if mismatches[first_mismatch := int(mismatches.argmax())]:
                return n_matched + first_mismatch
            n_matched = end
        return max_length
