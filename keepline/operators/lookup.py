"""Lookups against tables of unknown size, with support for heavily skewed join keys."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from keepline.errors import InvalidInputError
from keepline.functions.values import translate
from keepline.sources.scratch import materialize_and_count

MAX_INLINE_ENTRIES = 64
MAX_BROADCAST_BYTES = 64 * 2**20
# Salts are hash partitioned, so several are needed per task to balance the load.
SALTS_PER_TASK = 16

# Estimated size of a row in a broadcast table: its length as a string plus per-entry overhead.
_ENTRY_BYTES = "octet_length(string(struct(*))) + 64"


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check in the same pass whether it is small enough to broadcast."""
    materialized_df, size_bytes = materialize_and_count(df, _ENTRY_BYTES)
    return materialized_df, size_bytes <= MAX_BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Inner or left join ``df`` to a materialized lookup ``table``.

    Uses a broadcast join if the table's measured size is small enough, and a salted join otherwise.
    """
    size_bytes = table.selectExpr(f"sum({_ENTRY_BYTES})").first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(table), join_key, how)
    return salted_join(df, table, join_key, spread_by, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Inner or left join ``df`` to ``table``, salting the join key to spread skewed keys across tasks.

    The salt is a hash of the ``spread_by`` columns. Entries in ``table`` are replicated only for the
    salts that occur with their key. ``df`` is read twice.
    """
    if df.isStreaming:
        raise InvalidInputError(
            f"The table of {join_key} values is too large to look up from a stream."
        )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(shuffle_partitions * SALTS_PER_TASK))
    )
    salted_lookup = salted_df.select(join_key, "_salt").distinct().join(table, join_key)
    return salted_df.join(salted_lookup, [join_key, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class InlineLookup:
    """A small lookup inlined in the query plan to avoid a join."""

    entries: Mapping[str, int | float]

    def find(
        self, df: DataFrame, key_col: str, spread_by: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` unchanged and an expression mapping ``key_col`` to its value, or null if unmatched."""
        return df, translate(key_col, self.entries)

    def limited_to(self, keys: Collection[str]) -> "InlineLookup":
        """Return a lookup restricted to ``keys``."""
        return InlineLookup(
            {key: value for key, value in self.entries.items() if key in keys}
        )

    def key_of(self, value: int | float) -> str | None:
        """Return a key that maps to ``value``, or None if there is no match."""
        return next(
            (key for key, entry_value in self.entries.items() if entry_value == value),
            None,
        )


@dataclass(frozen=True)
class TableLookup:
    """A lookup of any size, backed by a materialized table with two columns: key and value."""

    table: DataFrame

    def find(
        self, df: DataFrame, key_col: str, spread_by: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        """Join ``df`` to the lookup table on ``key_col`` and return the result and the value column."""
        value_col = f"_found_{key_col}"
        return join_lookup(
            df, self.table.toDF(key_col, value_col), key_col, spread_by
        ), col(value_col)

    def limited_to(self, keys: Collection[str]) -> InlineLookup:
        """Collect the entries for a small set of ``keys`` into an inline lookup."""
        return InlineLookup(
            dict(self.table.filter(self.table[0].isin(*keys)).collect())
        )

    def key_of(self, value: int | float) -> str | None:
        """Return a key that maps to ``value``, or None if there is no match."""
        entry = self.table.filter(self.table[1] == value).first()
        return entry[0] if entry else None


Lookup = InlineLookup | TableLookup
