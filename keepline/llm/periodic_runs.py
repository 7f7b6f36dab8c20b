"""Detect and collapse repeated word sequences, such as looping model output, using string synchronising sets.

A *run* is a maximal span of words that repeats with some minimal period. Testing every period would take quadratic
time. Instead, at each scale (4, 8, 16, ...) a sparse set of positions is selected by hashing the words at those
positions (Kempa and Kociumaka, "String Synchronizing Sets", 2019). Selection depends only on a position's *context*,
the next ``2 * scale`` words, so the same offsets are selected in every repetition. When two positions with equal
contexts are between ``2 * scale`` and ``4 * scale`` apart, their distance is a candidate period, and comparing the
words directly determines the extent of the run.

No positions are selected inside highly periodic regions, where all hashes tie. Periods too small for the finest scale
are therefore detected separately, by comparing the text with a shifted copy, and the runs found so far identify those
regions at each scale. Hashes are only used to generate candidates, so the result is exact.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    lit,
    when,
)

from keepline.errors import InvalidInputError
from keepline.llm.arrays import (
    find_run_starts,
    sliding_minimum,
    find_true_ranges,
    window_hashes,
)
from keepline.llm.documents import row_as_struct

MIN_WORDS = 6
MIN_REPEATS = 4
FINEST_SCALE = 4
BYTES_AT_ONCE = 2**18

_UNSELECTABLE = np.uint64(2**63)
_FINDINGS = "n_words long, runs array<struct<start long, length long, period long>>, collapsed_text string"

# Maps each run's (start, exclusive end) to its minimal period.
Runs = dict[tuple[int, int], int]


def find_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed_text``, without a shuffle.

    Words are split on ASCII whitespace and compared without normalisation. A run needs at least ``min_words`` words
    and ``min_repeats`` full periods. ``runs`` lists each run's zero-based ``start``, ``length`` and ``period`` in
    words, sorted by start and then period. Runs may overlap or be nested. The collapsed text drops every word after
    the first period of any run and joins the remaining words with single spaces.

    A null text has no words. Each row is processed independently on its full text, even if its id is null or
    duplicated. Other columns are dropped, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _findings(min_repeats, min_words).alias("found")
    ).select("doc_id", "found.*")


def collapse_runs(
    docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse the text of documents that contain a run. Other texts (including nulls) and columns are unchanged."""
    with_runs = docs.select(
        row_as_struct(docs), _findings(min_repeats, min_words).alias("found")
    )
    text = expr("IF(size(found.runs) > 0, found.collapsed_text, document.text)")
    return with_runs.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def most_repeated_run(runs: str = "runs") -> Column:
    """Return the first run with the most repeats, compared as exact fractions, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def compute_runs(codes: np.ndarray, lengths: np.ndarray, min_repeats: int) -> Runs:
    """Find all runs in texts concatenated in descending order of ``lengths``, each followed by a unique sentinel."""
    runs: Runs = {}
    for period in range(1, 2 * FINEST_SCALE):
        has_min_repeats = sliding_minimum(
            codes[period:] == codes[:-period], (min_repeats - 1) * period
        )
        for start, end in find_true_ranges(has_min_repeats):
            runs.setdefault((start, end - 1 + min_repeats * period), period)

    scale = FINEST_SCALE
    while search_end := (lengths[lengths >= 2 * scale * min_repeats] + 1).sum():
        periodic_regions = [
            (start, end)
            for (start, end), period in runs.items()
            if period * min_repeats <= scale
        ]
        positions, contexts = synchronising_set(
            codes[:search_end], scale, periodic_regions
        )
        checked_until = (0, 0)
        for period, position in sorted(
            _find_candidate_periods(positions, contexts, range(2 * scale, 4 * scale))
        ):
            if (period, position) >= checked_until:
                start = position - _common_prefix_length(
                    codes[:position][::-1], codes[: position + period][::-1]
                )
                end = (
                    position
                    + period
                    + _common_prefix_length(
                        codes[position:], codes[position + period :]
                    )
                )
                checked_until = period, end - period
                if end - start >= min_repeats * period:
                    runs.setdefault((start, end), period)
        scale *= 2
    return runs


def synchronising_set(
    codes: np.ndarray, scale: int, periodic_regions: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the synchronising positions, about two per ``scale`` codes, and their context hashes.

    A position is selected if the first or last window of its context has the minimum hash in that context. Windows
    are ``scale`` codes long, and those inside any of the ``periodic_regions`` are excluded.
    """
    hashes = window_hashes(codes, scale) >> np.uint64(1)
    masked_hashes = hashes.copy()
    for start, end in periodic_regions:
        masked_hashes[start : max(start, end - scale + 1)] = _UNSELECTABLE
    min_hashes = sliding_minimum(masked_hashes, scale + 1)
    is_boundary_min = (
        np.minimum(masked_hashes[:-scale], masked_hashes[scale:]) == min_hashes
    )
    positions = np.flatnonzero(is_boundary_min & (min_hashes != _UNSELECTABLE))
    return positions, np.uint64(3) * hashes[positions] + hashes[positions + scale]


def _find_candidate_periods(
    positions: np.ndarray, contexts: np.ndarray, periods: range
) -> Iterator[tuple[int, int]]:
    """Yield (distance, first position) for pairs of equal contexts. These are sparse, so few pairs are in range."""
    position_bits = int(positions.max(initial=0)).bit_length()
    sorted_keys = np.sort(
        contexts.view(np.int64) >> position_bits << position_bits | positions
    )
    contexts = sorted_keys >> position_bits
    positions = sorted_keys & (2**position_bits - 1)
    for step in count(1):
        match_indices = np.flatnonzero(contexts[step:] == contexts[:-step])
        distances = positions[match_indices + step] - positions[match_indices]
        if not (distances < periods.stop).any():
            return
        in_range = (distances >= periods.start) & (distances < periods.stop)
        yield from zip(
            distances[in_range].tolist(), positions[match_indices[in_range]].tolist()
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time linear in that length."""
    n_matched, limit = 0, min(len(left), len(right))
    while n_matched < limit:
        chunk_end = min(limit, 4 * n_matched + 64)
        mismatches = left[n_matched:chunk_end] != right[n_matched:chunk_end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return n_matched + first_mismatch
        n_matched = chunk_end
    return limit


def _findings(min_repeats: int, min_words: int) -> Column:
    if min_repeats < 3:
        raise InvalidInputError(
            "A run needs at least 3 repeats, or it may hold no two selected positions."
        )

    @arrow_udf(_FINDINGS)
    def periodic_runs(texts: pa.Array) -> pa.Array:
        batch_starts = find_run_starts(
            np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
        )
        batches = [
            texts[start:end] for start, end in pairwise([*batch_starts, len(texts)])
        ]
        return pa.concat_arrays(
            [_find_runs_in_batch(batch, min_repeats, min_words) for batch in batches]
        )

    return periodic_runs(coalesce("text", lit("")))


def _find_runs_in_batch(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    """Find runs in a batch of texts, sorting them longest first so each scale can skip texts that are too short."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    lengths = np.bincount(text_indices, minlength=len(texts))
    order = np.argsort(-lengths)
    text_offsets = np.cumulative_sum(lengths[order] + 1, include_initial=True)
    word_positions = np.arange(len(words)) + np.repeat(
        text_offsets[np.argsort(order)] - (np.cumsum(lengths) - lengths), lengths
    )
    codes = np.arange(len(words), len(words) + text_offsets[-1])
    codes[word_positions] = words.dictionary_encode().indices

    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    keep_mask = np.ones(len(codes), bool)
    batch_runs = compute_runs(codes, lengths[order], min_repeats)
    for start, period, end in sorted(
        (start, period, end) for (start, end), period in batch_runs.items()
    ):
        if end - start >= min_words:
            text_rank = text_offsets.searchsorted(start, "right") - 1
            runs[order[text_rank]].append(
                {
                    "start": start - text_offsets[text_rank],
                    "length": end - start,
                    "period": period,
                }
            )
            keep_mask[start + period : end] = False

    keep_mask = keep_mask[word_positions]
    list_offsets = np.cumulative_sum(
        np.bincount(text_indices[keep_mask], minlength=len(texts)), include_initial=True
    )
    collapsed = pc.binary_join(
        pa.ListArray.from_arrays(list_offsets, words.filter(keep_mask)),
        pa.scalar(" ", words.type),
    )
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    return pa.StructArray.from_arrays(
        [lengths, pa.array(runs, pa.list_(run_type)), collapsed],
        ["n_words", "runs", "collapsed_text"],
    )
