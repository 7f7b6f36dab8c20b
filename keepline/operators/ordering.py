"""Row numbers and running totals over groups that are too large for one task.

Spark sorts each window partition in a single task, which does not scale to a whole table, a churn
class or a skewed key. This module range partitions the rows into slices of roughly equal size. Windows
run within each slice, and a small broadcast table supplies the offsets from the other slices.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lead, try_element_at, when

from keepline.functions.values import parse_json_literal, quoted
from keepline.sources.scratch import materialize_and_count

# Use one slice per shuffle partition, as long as the slice size stays within these bounds.
MIN_SLICE_ROWS = 75_000
MAX_SLICE_ROWS = 10_000_000
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 64
# For long sort keys, reduce the sample count, and if necessary the slice count, to stay within this limit.
MAX_SAMPLE_BYTES = 64 * 2**20
MIN_SAMPLES_PER_SLICE = 8


class OrderedRows:
    """Rows of ``df`` in ascending order of the ``order_by`` SQL expressions within each ``partition_by`` group.

    The sort key must be unique within a group. The input is materialized once. Sampling only
    determines the slice boundaries; all results are exact. A table that is too small to
    give every task a full slice uses fewer tasks, unless ``use_all_tasks`` is set.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        partition_by: Sequence[str] = (),
        use_all_tasks: bool = False,
    ):
        self._columns = df.columns
        self._order_by = list(order_by)
        self._groups = [quoted(name) for name in partition_by] or ["_everything"]
        self._rows, self.count = materialize_and_count(
            df.selectExpr("*", "0 AS _slice", "true AS _everything")
        )
        self._cut_groups: list[int] = []
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_full_slices = self.count // min(
            MIN_SLICE_ROWS, SAMPLES_PER_SLICE if use_all_tasks else MIN_SLICE_ROWS
        )
        self._slices = min(
            max(shuffle_partitions, math.ceil(self.count / MAX_SLICE_ROWS)),
            max_full_slices,
            MAX_SLICES,
        )
        if self._slices > 1:
            num_samples = self._affordable_samples()
            self._slices = max(
                2, min(self._slices, num_samples // MIN_SAMPLES_PER_SLICE)
            )
            self._cut_into(self._slices, num_samples)

    @property
    def rows(self) -> DataFrame:
        """The materialized input."""
        return self._rows.select(self._columns)

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group as column ``name``."""
        return self.accumulate({name: "1"})

    def accumulate(
        self,
        running_sums: Mapping[str, str],
        totals: Mapping[str, str] | None = None,
        leads: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add window columns, given as mappings from column name to a SQL expression that is never null.

        ``running_sums`` are summed up to and including the current row, ``totals`` are summed over the
        whole group, and ``leads`` take the next row's value, or null for the last row in the group.
        """
        totals, leads = totals or {}, leads or {}
        slice_window = Window.partitionBy("_slice", *self._groups).orderBy(
            *map(F.expr, self._order_by)
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        partitioned_df = (
            self._rows.repartitionById(self._slices, "_slice")
            if self._cut_groups
            else self._rows
        )
        result_df = partitioned_df.withColumns(
            {
                name: F.expr(f"sum({expr})").over(running_window)
                for name, expr in running_sums.items()
            }
            | {
                name: F.expr(f"sum({expr})").over(total_window)
                for name, expr in totals.items()
            }
            | {
                name: lead(F.expr(expr)).over(slice_window)
                for name, expr in leads.items()
            }
        )
        if self._cut_groups:
            offsets_df = broadcast(self._from_other_slices(running_sums, totals, leads))
            join_condition = " AND ".join(
                f"{name} <=> _piece.{name}" for name in ["_slice", *self._groups]
            )
            result_df = result_df.join(
                offsets_df, F.expr(join_condition), "left"
            ).withColumns(
                {
                    name: F.expr(f"{name} + coalesce(_others.{name}, 0)")
                    for name in [*running_sums, *totals]
                }
                | {name: F.expr(f"coalesce({name}, _others.{name})") for name in leads}
            )
        return result_df.select(*self._columns, *running_sums, *totals, *leads)

    def _sort_key(self) -> str:
        fields = (
            f"{expr} AS part_{index}"
            for index, expr in enumerate([*self._groups, *self._order_by])
        )
        return f"struct({', '.join(fields)})"

    def _affordable_samples(self) -> int:
        target_samples = self._slices * SAMPLES_PER_SLICE
        keys_df = self._rows.selectExpr(f"{self._sort_key()} AS key").select("key.*")
        length_exprs = [
            f"coalesce(octet_length({name}), 0)"
            for name, dtype in keys_df.dtypes
            if dtype in ("string", "binary")
        ]
        avg_key_bytes = (
            keys_df.selectExpr(f"avg({' + '.join(length_exprs)})").first()[0]
            if length_exprs
            else 0
        )
        return min(
            target_samples,
            max(SAMPLES_PER_SLICE, int(MAX_SAMPLE_BYTES / max(avg_key_bytes, 1))),
        )

    def _cut_into(self, num_slices: int, num_samples: int) -> None:
        """Choose range boundaries from a bounded sample and assign each row to a slice by binary search."""
        sample_df = self._rows.sample(min(1.0, num_samples / self.count), seed=0)
        boundaries_df = sample_df.agg(
            F.expr(f"sort_array(collect_list({self._sort_key()})) AS keys")
        ).selectExpr(
            f"transform(sequence(1L, {num_slices - 1}L), i -> get(keys, int(i * size(keys) div {num_slices}))) AS cuts"
        )
        boundary_group_sql = ", ".join(
            f"cut.part_{index}" for index in range(len(self._groups))
        )
        boundaries_json, self._cut_groups = boundaries_df.selectExpr(
            "to_json(cuts)",
            f"array_distinct(transform(cuts, cut -> xxhash64({boundary_group_sql})))",
        ).first()
        boundaries = parse_json_literal(
            boundaries_json, boundaries_df.schema["cuts"].dataType
        )
        keyed_df = self._rows.withColumn("_key", F.expr(self._sort_key()))
        slice_id = col("_slice")
        for bit in reversed(range((num_slices - 1).bit_length())):
            step = when(
                try_element_at(boundaries, slice_id + 2**bit) <= col("_key"), 2**bit
            ).otherwise(0)
            keyed_df = keyed_df.withColumn("_slice", slice_id + step)
        self._rows = keyed_df.drop("_key")

    def _from_other_slices(
        self,
        running_sums: Mapping[str, str],
        totals: Mapping[str, str],
        leads: Mapping[str, str],
    ) -> DataFrame:
        """For each slice and group, compute the sum offsets and lead values from the group's other slices.

        Only groups that contain a boundary span multiple slices, so there are at most two rows per slice.
        """
        group_cols_sql = ", ".join(self._groups)
        contains_boundary = f"xxhash64({group_cols_sql}) IN ({', '.join(f'{group_hash}L' for group_hash in self._cut_groups)})"
        partial_aggs_df = (
            self._rows.filter(contains_boundary)
            .groupBy("_slice", *self._groups)
            .agg(
                *[
                    F.expr(f"sum({expr}) AS {name}")
                    for name, expr in {**running_sums, **totals}.items()
                ],
                *[
                    F.expr(f"min_by({expr}, {self._sort_key()}) AS {name}")
                    for name, expr in leads.items()
                ],
            )
        )
        over_clause = f"OVER (PARTITION BY {group_cols_sql} ORDER BY _slice)"
        offset_exprs = [
            *[f"sum({name}) {over_clause} - {name} AS {name}" for name in running_sums],
            *[
                f"sum({name}) OVER (PARTITION BY {group_cols_sql}) - {name} AS {name}"
                for name in totals
            ],
            *[f"lead({name}) {over_clause} AS {name}" for name in leads],
        ]
        return partial_aggs_df.selectExpr(
            f"struct(_slice, {group_cols_sql}) AS _piece",
            f"struct({', '.join(offset_exprs)}) AS _others",
        )
