"""A Bloom filter of 64-bit hashes, built by an aggregation and asked inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MAX_WORDS = 2**21
SHIFTS = (8, 14, 20, 26)


@dataclass(frozen=True)
class BloomFilter:
    """It takes at most 16 MiB. Beyond a few million hashes it lets more others pass, but it never stops its own."""

    words: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame, n_hashes: int) -> "BloomFilter":
        """The filter of the column ``hash``, sized for ``n_hashes`` rows."""
        n_words = min(MAX_WORDS, 4 * 2 ** n_hashes.bit_length())
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in SHIFTS
        )
        by_word = hashes.groupBy(expr(f"shiftright(hash, 40) & {n_words - 1}"))
        places, filled = by_word.agg(expr(f"bit_or({bits})")).toArrow().columns
        words = np.zeros(n_words, np.int64)
        words[places.to_numpy()] = filled.to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(words))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """The places of the hashes that the filter may hold."""
        words = self.words.value
        hashes = hashes.view(np.int64)
        own_words = words[(hashes >> 40) & (len(words) - 1)]
        places = np.flatnonzero(own_words)
        for shift in SHIFTS:
            places = places[
                (own_words[places] >> ((hashes[places] >> shift) & 63)) & 1 == 1
            ]
        return places
