"""Exact substring deduplication using suffix arrays built by two-stage sorting.

A suffix array is built for each block of text that may contain repeats (see ``repeats``), following Itoh and
Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999). A suffix is *type B* (rising)
if it is smaller than its successor, and *type A* (falling) otherwise. Only B* suffixes, the last in each run of
type B suffixes, are sorted directly. Two scans over the first-byte buckets induce the order of the rest.
Suffixes with a long common prefix are then adjacent, and those prefixes are the repeated substrings.
"""

import numpy as np
from pyspark.sql import DataFrame

from keepline.llm.arrays import find_run_starts
from keepline.llm.repeats import BYTES, remove_repeats

WINDOW_BYTES = 400
# Suffix sorting is expensive, so an anchor is split across blocks once it has this many windows' worth of text.
HOT_KEY_THRESHOLD = 32
BYTES_IN_KEY = 4
MAX_COMPARED_BYTES = 2**22


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs at another position in any document.

    Matches may overlap but never cross document boundaries. All occurrences, including the first, are removed
    based on the original input. Texts shorter than a window are unchanged. Returns each row's ``doc_id``,
    ``n_bytes``, ``n_removed``, maximal removed ``spans`` (zero-based, end-exclusive byte offsets) and
    ``kept_bytes``, which is binary because a span boundary may split a multibyte character.

    Null text is treated as empty. Each row is a separate document regardless of its id, so every window of a
    duplicate row is a repeat. Other columns are dropped, and empty input produces an empty result.
    """
    deduplicated = remove_repeats(docs, BYTES, window, find_repeated_bytes, crowd)
    return deduplicated.withColumnsRenamed({"n_units": "n_bytes", "kept": "kept_bytes"})


def find_repeated_bytes(
    pieces: list[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the windows of ``pieces``: those with a duplicate, and those with one that sorts earlier."""
    # Append a unique sequence number to each piece as a separator that terminates common prefixes.
    terminated_pieces = [
        piece + index.to_bytes(4) for index, piece in enumerate(pieces)
    ]
    text = np.frombuffer(b"".join(terminated_pieces), np.uint8)
    lengths = [len(piece) for piece in terminated_pieces]
    is_window_start = (
        np.repeat(np.cumsum(lengths) - 4, lengths) - np.arange(len(text)) >= window
    )

    suffixes = build_suffix_array(text)
    group_ids = np.cumsum(build_lcp_array(text, suffixes) < window)
    has_full_window = is_window_start[suffixes]
    starts = suffixes[has_full_window]
    group_ids = group_ids[has_full_window]
    is_same_group = group_ids[1:] == group_ids[:-1]
    matches_next, matches_previous = np.zeros((2, len(text)), bool)
    matches_next[starts[:-1][is_same_group]] = matches_previous[
        starts[1:][is_same_group]
    ] = True
    return (matches_next | matches_previous)[is_window_start], matches_previous[
        is_window_start
    ]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes in lexicographic order."""
    run_starts = find_run_starts(text)
    run_lengths = np.diff(run_starts, append=len(text))
    is_type_b = np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], False), run_lengths
    )
    b_star = np.flatnonzero(is_type_b[:-1] & ~is_type_b[1:])
    buckets = _Buckets(text, is_type_b, run_starts + run_lengths - 1, run_lengths)
    buckets.induce_rising(b_star[_sort_b_star_suffixes(text, b_star)])
    buckets.induce_falling()
    return buckets.suffixes


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its suffix array predecessor, or 0 for the first.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the pair one byte
    earlier. Only the other pairs are compared (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffixes] = np.append(size, suffixes[:-1])
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (previous[1:] != previous[:-1] + 1) | (
        text[:-1] != text[previous[1:] - 1]
    )
    irreducible = np.flatnonzero(is_irreducible)
    match_ends = irreducible + _common_prefix_lengths(
        text, irreducible, previous[irreducible]
    )
    return (np.repeat(match_ends, np.diff(irreducible, append=size)) - np.arange(size))[
        suffixes
    ]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing wider chunks as fewer pairs still match."""
    padded = np.concatenate([text, np.zeros(len(text) + 8, np.uint8)])
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 8
    while len(active):
        chunks = np.lib.stride_tricks.sliding_window_view(padded, width)
        mismatches = (
            chunks[left[active] + lengths[active]]
            != chunks[right[active] + lengths[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] += np.where(is_full_match, width, first_mismatch)
        active = active[is_full_match & (lengths[active] < max_lengths[active])]
        width = max(
            8, min(2 * width, len(text), MAX_COMPARED_BYTES // max(1, len(active)))
        )
    return np.minimum(lengths, max_lengths)


class _Ranking:
    """Item ranks, refined one sort key at a time. Tied items share their group's lowest rank."""

    def __init__(self, size: int):
        self.ranks = np.zeros(size, np.int64)

    def refine(self, tied: np.ndarray, keys: np.ndarray, key_bits: int) -> np.ndarray:
        """Break ties by ``keys`` and return the items that remain tied. ``tied`` must contain whole groups."""
        sort_keys = self.ranks[tied] << key_bits | keys
        order = np.argsort(sort_keys)
        tied, sort_keys = tied[order], sort_keys[order]
        old_ranks = sort_keys >> key_bits
        groups = find_run_starts(old_ranks)
        subgroups = find_run_starts(sort_keys)
        group_start = np.repeat(groups, np.diff(groups, append=len(tied)))
        sizes = np.diff(subgroups, append=len(tied))
        self.ranks[tied] = old_ranks + np.repeat(subgroups, sizes) - group_start
        return tied[np.repeat(sizes > 1, sizes)]

    def tied(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.ranks)[self.ranks] > 1)


def _sort_b_star_suffixes(text: np.ndarray, b_star: np.ndarray) -> np.ndarray:
    """Sort the B* suffixes by their bytes up to the next B* suffix, then by prefix doubling (stage one)."""
    ranking = _Ranking(len(b_star))
    ends = np.append(b_star[1:] + 2, len(text))
    symbols = np.append(text.astype(np.int16) + 1, np.zeros(BYTES_IN_KEY, np.int16))
    tied, depth = np.arange(len(b_star)), 0
    while len(tied):
        start = b_star[tied] + depth
        end = ends[tied]
        keys = np.zeros(len(tied), np.int64)
        for offset in range(BYTES_IN_KEY):
            keys = keys << 9 | symbols[start + offset] * (start + offset < end)
        tied = ranking.refine(tied, keys, 9 * BYTES_IN_KEY)
        depth = depth + BYTES_IN_KEY
        tied = tied[b_star[tied] + depth <= ends[tied]]

    tied, stride = ranking.tied(), 1
    while len(tied):
        next_ranks = np.append(ranking.ranks + 1, 0).take(tied + stride, mode="clip")
        tied = ranking.refine(tied, next_ranks, len(b_star).bit_length())
        stride = 2 * stride
    return np.argsort(ranking.ranks)


class _Buckets:
    """First-byte buckets for induced sorting (stage two). Type A suffixes precede type B suffixes in each bucket."""

    def __init__(
        self,
        text: np.ndarray,
        is_type_b: np.ndarray,
        run_ends: np.ndarray,
        run_lengths: np.ndarray,
    ):
        self.suffixes = np.empty(len(text), np.int64)
        self._text = text
        self._run_length = np.zeros(len(text), np.int32)
        self._run_length[run_ends] = run_lengths
        sizes = np.bincount(text, minlength=256)
        self._used = np.flatnonzero(sizes)
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self._middles = self._ends - np.bincount(text[is_type_b], minlength=256)

    def induce_rising(self, sorted_b_star: np.ndarray) -> None:
        """Induce type B suffixes from sorted suffixes preceded by a smaller byte, in descending bucket order."""
        successors = (
            sorted_b_star[np.argsort(self._text[sorted_b_star + 1], kind="stable")] + 1
        )
        offsets = np.searchsorted(self._text[successors], np.arange(257))
        next_free = self._ends - 1
        for byte in self._used[::-1]:
            descending = self._with_runs(
                self.suffixes[next_free[byte] + 1 : self._ends[byte]][::-1]
            )
            self.suffixes[self._middles[byte] : self._ends[byte]] = descending[::-1]
            predecessors = (
                np.concatenate(
                    [
                        descending[descending > 0],
                        successors[offsets[byte] : offsets[byte + 1]][::-1],
                    ]
                )
                - 1
            )
            self._place(predecessors[self._text[predecessors] < byte], next_free, -1)

    def induce_falling(self) -> None:
        """Induce type A suffixes from sorted suffixes preceded by a larger byte, in ascending bucket order."""
        next_free = self._starts.copy()
        self._place(np.array([len(self._text) - 1]), next_free, 1)
        for byte in self._used:
            start = self._starts[byte]
            self.suffixes[start : self._middles[byte]] = self._with_runs(
                self.suffixes[start : next_free[byte]]
            )
            bucket = self.suffixes[start : self._ends[byte]]
            predecessors = bucket[bucket > 0] - 1
            self._place(predecessors[self._text[predecessors] > byte], next_free, 1)

    def _with_runs(self, run_ends: np.ndarray) -> np.ndarray:
        """Expand runs of equal bytes in induced order: the run ends, then the suffixes one byte earlier, and so on."""
        lengths = self._run_length[run_ends]
        long_run_ends = run_ends[lengths > 1]
        n_remaining = lengths[lengths > 1] - 1
        offsets = np.arange(1, n_remaining.sum() + 1) - np.repeat(
            np.cumsum(n_remaining) - n_remaining, n_remaining
        )
        return np.concatenate(
            [
                run_ends,
                (np.repeat(long_run_ends, n_remaining) - offsets)[
                    np.argsort(offsets, kind="stable")
                ],
            ]
        )

    def _place(self, positions: np.ndarray, next_free: np.ndarray, step: int) -> None:
        """Write suffixes to the next free slots of their buckets, in the given order."""
        first_bytes = self._text[positions]
        counts = np.bincount(first_bytes, minlength=256)
        slots = np.repeat(
            next_free - step * (np.cumsum(counts) - counts), counts
        ) + step * np.arange(len(positions))
        self.suffixes[slots] = positions[np.argsort(first_bytes, kind="stable")]
        next_free += step * counts
