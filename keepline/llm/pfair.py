"""Compute the Pfair schedule for any number of sources, in parallel over ranges of slots.

Sources with equal weight form a tier. Their blocks share release times and deadlines, so they are served round-robin,
and the only state that earliest-deadline-first scheduling needs is a count of served blocks per tier.

Each range is first simulated with no incoming backlog. Blocks it cannot serve even then always carry over to the next
range. The remaining blocks compete with the actual backlog by deadline alone (Dekel and Sahni, "Binary Trees and
Parallel Scheduling Algorithms", 1983). This gives each range the same initial state as a sequential run would.

Only these states pass through the driver. The number of ranges is capped to keep them within
``MAX_STATE_BYTES``, and each task receives only its own state.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keepline.llm.arrays import values_of

MAX_STATE_BYTES = 64 * 2**20
ROWS_AT_ONCE = 16_384

_STRETCH = "start long, stop long, served array<long>"
_SLOT = ["slot", "tier", "member", "block", "release", "deadline"]


class WeightTiers:
    """Sources grouped by exact weight: tier ``t`` has ``members[t]`` sources with positive weight ``weights[t]``."""

    def __init__(self, weights: Sequence[float], members: Sequence[int]):
        scale = math.lcm(*(Fraction(weight).denominator for weight in weights))
        self.members = list(members)
        self.shares = [int(Fraction(weight) * scale) for weight in weights]
        self.total = sum(share * count for share, count in zip(self.shares, members))

    def release(self, tier: int, block: int) -> int:
        return block * self.total // self.shares[tier]

    def deadline(self, tier: int, block: int) -> int:
        return -(-(block + 1) * self.total // self.shares[tier])

    def schedule(self, spark: SparkSession, n_slots: int) -> DataFrame:
        """Return a row for each of the first ``n_slots`` slots, breaking deadline ties by ``tier``, then ``member``."""
        max_ranges = MAX_STATE_BYTES // (8 * max(1, len(self.members)))
        n_ranges = max(
            1,
            min(
                n_slots, max_ranges, int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
        )
        n_partitions = min(n_ranges, spark.sparkContext.defaultParallelism)
        slot_ranges = spark.range(0, n_ranges, 1, n_partitions).selectExpr(
            f"id * {n_slots} div {n_ranges} AS start",
            f"(id + 1) * {n_slots} div {n_ranges} AS stop",
        )
        no_backlog_states = (
            slot_ranges.mapInArrow(self._without_leftovers, _STRETCH)
            .toArrow()
            .sort_by("start")
        )
        served = [0] * len(self.members)
        initial_states = []
        for stop, max_served in zip(
            no_backlog_states["stop"], no_backlog_states["served"]
        ):
            initial_states.append(pa.array([served], pa.list_(pa.int64())))
            served = self._carried(served, max_served.as_py(), stop.as_py())
        ranges_with_state = spark.createDataFrame(
            no_backlog_states.drop_columns("served").append_column(
                "served", pa.concat_arrays(initial_states)
            )
        )
        return ranges_with_state.repartition(n_partitions).mapInArrow(
            self._slots, ", ".join(f"{name} long" for name in _SLOT)
        )

    def _runs(
        self, served: list[int], start: int, stop: int
    ) -> Iterator[tuple[int, int, int, range]]:
        """Yield (first slot, tier, block, members) for each run of slots in a range, updating ``served`` in place."""
        unreleased = [
            (self.release(tier, count // self.members[tier]), tier)
            for tier, count in enumerate(served)
        ]
        heapq.heapify(unreleased)
        slot, ready = start, []
        while slot < stop:
            while unreleased and unreleased[0][0] <= slot:
                _, tier = heapq.heappop(unreleased)
                heapq.heappush(
                    ready,
                    (self.deadline(tier, served[tier] // self.members[tier]), tier),
                )
            length = min(stop, unreleased[0][0] if unreleased else stop) - slot
            if ready:
                tier = ready[0][1]
                block, member = divmod(served[tier], self.members[tier])
                length = min(length, self.members[tier] - member)
                served[tier] += length
                if member + length == self.members[tier]:
                    heapq.heappop(ready)
                    heapq.heappush(unreleased, (self.release(tier, block + 1), tier))
                yield slot, tier, block, range(member, member + length)
            slot += length

    def _without_leftovers(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the served counts at the end of each range, assuming it starts with no backlog of released blocks."""
        for start, stop in _rows(batches):
            served = [
                -(-start * share // self.total) * count
                for share, count in zip(self.shares, self.members)
            ]
            for _ in self._runs(served, start, stop):
                pass
            counts = pa.array([served], pa.list_(pa.int64()))
            yield pa.record_batch({"start": [start], "stop": [stop], "served": counts})

    def _carried(
        self, prev_served: list[int], max_served: list[int], stop: int
    ) -> list[int]:
        """Return the actual counts at ``stop``: all due blocks, then earliest deadlines up to ``max_served`` per tier."""
        due_blocks = [stop * share // self.total for share in self.shares]
        served = [
            max(count, blocks * members)
            for count, blocks, members in zip(prev_served, due_blocks, self.members)
        ]
        free_slots = stop - sum(served)
        for tier in sorted(
            range(len(due_blocks)),
            key=lambda tier: self.deadline(tier, due_blocks[tier]),
        ):
            allocated = min(free_slots, max_served[tier] - served[tier])
            served[tier] += allocated
            free_slots -= allocated
        return served

    def _slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = (
            (
                slot,
                tier,
                member,
                block,
                self.release(tier, block),
                self.deadline(tier, block),
            )
            for start, stop, served in _rows(batches)
            for first_slot, tier, block, members in self._runs(served, start, stop)
            for slot, member in enumerate(members, first_slot)
        )
        for batch in batched(slots, ROWS_AT_ONCE):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*batch)], _SLOT
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))
