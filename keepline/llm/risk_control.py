"""Select a filter's strictness level with a statistical guarantee on its false rejection rate.

Implements "Learn then Test" (Angelopoulos et al., 2021) with fixed-sequence testing. Levels are tested in order
until one fails, which needs no multiple-testing correction, and any level that passed may then be selected.
"""

import math
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np


class LevelChoice(NamedTuple):
    """A selected level, its rejected and total good-item counts, and the upper confidence bound on that rate."""

    level: int
    good_rejected: int
    good_labelled: int
    rejection_bound: float


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson bound: the rate at which at most ``events`` in ``trials`` has probability ``alpha``."""
    if events >= trials:
        return 1.0
    low, high = events / trials, 1.0
    while low < (rate := (low + high) / 2) < high:
        low, high = (
            (rate, high) if _binomial_cdf(events, trials, rate) > alpha else (low, rate)
        )
    return high


def trials_needed(max_rate: float, alpha: float) -> int:
    """Return the minimum number of trials needed to bound a rate by ``max_rate``, even with no observed events."""
    return math.ceil(math.log(alpha) / math.log1p(-max_rate))


def choose_level(
    good_counts: Sequence[int], bad_counts: Sequence[int], max_rate: float, alpha: float
) -> LevelChoice:
    """Return the certified level with the fewest misclassifications, taking the middle one on ties.

    ``good_counts[i]`` and ``bad_counts[i]`` count the items first rejected at level ``i + 1``; the last entries
    count the items that no level rejects. Level 0 rejects nothing, so it needs no test.
    """
    n_good = sum(good_counts)
    good_rejected, bad_rejected = (
        np.cumulative_sum(counts[:-1], include_initial=True)
        for counts in (good_counts, bad_counts)
    )
    bounds = (
        binomial_upper_bound(int(events), n_good, alpha) for events in good_rejected[1:]
    )
    certified_bounds = [0.0, *takewhile(lambda bound: bound <= max_rate, bounds)]
    net_errors = (good_rejected - bad_rejected)[: len(certified_bounds)]
    best_levels = np.flatnonzero(net_errors == net_errors.min())
    level = int(best_levels[len(best_levels) // 2])
    return LevelChoice(
        level, int(good_rejected[level]), n_good, certified_bounds[level]
    )


def _binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Compute the binomial CDF below the mean. Terms beyond 40 standard deviations underflow and are skipped."""
    counts = np.arange(events, max(0, events - 40 * math.isqrt(events) - 40), -1)
    log_ratios = (
        np.log(counts / (trials - counts + 1)) + math.log1p(-rate) - math.log(rate)
    )
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    max_log_pmf = (
        log_coefficient
        + events * math.log(rate)
        + (trials - events) * math.log1p(-rate)
    )
    return float(
        np.exp(max_log_pmf + np.cumulative_sum(log_ratios, include_initial=True)).sum()
    )
