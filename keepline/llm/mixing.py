"""Interleave sources so that every prefix of a corpus matches the target weights.

Each source is shuffled and split into blocks with the same number of documents. Under Pfair scheduling (Baruah et al.,
"Proportionate Progress", 1996), zero-based block ``k`` of a source with weight ``w`` is released at
slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Each slot is assigned the released block with the
earliest deadline, so every source stays less than one block away from its target share.

With integer weights, the schedule is periodic and its period is the sum of the weights. One period is computed from
the weights alone, and each document's position is derived arithmetically from its rank. A weights table may contain
any number of sources and has no short period, so its slots are computed on the executors (see ``pfair``).

``mix_sources`` passes full rows through every stage, so it suits ids and other small rows. ``mix_documents`` schedules
only keys and shuffles each text once, into the shard that contains its position.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    first,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from keepline.errors import InvalidInputError
from keepline.functions.values import constant, quoted, translate
from keepline.llm.arrays import to_record_batch
from keepline.llm.documents import SEED, row_as_struct, full_row_hash
from keepline.llm.pfair import WeightTiers
from keepline.operators.lookup import join_lookup, materialize_and_check_broadcast
from keepline.operators.ordering import OrderedRows
from keepline.operators.rows import first_per_key
from keepline.sources.scratch import materialize, shuffle_cleanup

# Key for the weight shared by all sources without an explicit weight, including the null source.
OTHERS = None
MAX_PERIOD = 100_000
MAX_EPOCHS = 10_000
MAX_DISTINCT_WEIGHTS = 2**19
BLOCK_DOCS = 4
SHUFFLE_ROUNDS = 24

SCHEDULE = [
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
]

Weights = Mapping[str | None, int]

_TIERS = pa.schema(
    [("weight", pa.float64()), ("tier", pa.int64()), ("target_weight", pa.float64())]
)


def compute_smoothed_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Compute a ``weight`` per ``source``, including null, as its document count raised to ``exponent``.

    An ``exponent`` of 1 preserves the original proportions, and 0 makes them uniform.
    """
    return docs.groupBy("source").agg(F.pow(count("*"), lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_docs: int = BLOCK_DOCS,
    repeat: bool = True,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Return the mixed documents with the ``SCHEDULE`` columns, which overwrite existing columns of the same name.

    ``position`` is a contiguous zero-based document index, and ``slot`` is the equivalent for blocks. With ``repeat``,
    the mixture continues until every document has been used, and an exhausted source starts its next ``epoch``.
    Otherwise it ends when the first source is exhausted. Sources without a weight are dropped, and the weights of
    empty sources are redistributed. Deadline ties are broken by the order of ``weights``.

    Each source is sorted by a seeded hash of the ``shuffle_by`` columns and reshuffled in each later epoch. A block
    never contains a document twice, so with ``repeat``, ``block_docs`` is capped at the size of the smallest source.
    Tied rows, such as duplicates or rows with a null id, each get their own position. A null source falls under
    ``OTHERS``. Texts, including nulls, pass through unchanged, and empty input produces empty output.

    ``weights`` may also be a table with one ``weight`` per ``source``. In that case null is a regular source, and
    deadline ties are broken by descending weight, then by name. The number of sources is unlimited, but more than
    ``MAX_DISTINCT_WEIGHTS`` distinct weights are rejected. Size-based weights stay below that up to 10**11 documents.
    """
    if block_docs < 1:
        raise InvalidInputError("Blocks need a document.")
    sort_key = shiftrightunsigned(xxhash64(lit(seed), *shuffle_by), 1)
    rows = docs.select(row_as_struct(docs), "source", sort_key.alias("draw"))
    scheduled = (
        _schedule_by_table if isinstance(weights, DataFrame) else _schedule_by_period
    )(rows, weights, block_docs, repeat, seed)
    return _unpack_documents(
        scheduled.withColumn("position", expr("slot * block_docs + turn % block_docs")),
        docs.columns,
    )


def mix_documents(
    docs: DataFrame,
    weights: Weights | DataFrame,
    block_docs: int = BLOCK_DOCS,
    repeat: bool = True,
    shuffle_by: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Return the ``mix_sources`` mixture in training order, with one shard of positions per shuffle partition.

    If the schedule's measured size is small enough, it is broadcast and the texts are only shuffled into their shards.
    Otherwise the join adds one earlier shuffle, which moves each distinct row only once.
    """
    # Duplicate rows are interchangeable, so they can share a join key.
    join_key = full_row_hash(docs).alias("key")
    keys = materialize(
        docs.select(join_key, "source", struct(*shuffle_by).alias("shuffled_by"))
    )
    with shuffle_cleanup(docs.sparkSession):
        mixed = mix_sources(keys, weights, block_docs, repeat, ["shuffled_by"], seed)
        schedule, can_broadcast = materialize_and_check_broadcast(
            mixed.select("key", *SCHEDULE)
        )
        # Inline a one-element array to hide the key expression, or the optimiser would restate it per column subset.
        texts = docs.select(inline(array(struct(join_key, row_as_struct(docs)))))
        if not keys.groupBy("key").count().filter("count > 1").isEmpty():
            texts = materialize(first_per_key(texts, ["key"], ["key"]))
    scheduled = _unpack_documents(
        texts.join(broadcast(schedule) if can_broadcast else schedule, "key"),
        docs.columns,
    )
    n_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_id = expr(f"int(position * {n_shards} div {max(1, schedule.count())})")
    return scheduled.repartitionById(n_shards, shard_id).sortWithinPartitions(
        "position"
    )


def _unpack_documents(scheduled: DataFrame, columns: Sequence[str]) -> DataFrame:
    passthrough_cols = [
        f"document.{quoted(name)}" for name in columns if name.lower() not in SCHEDULE
    ]
    return scheduled.select(*passthrough_cols, *SCHEDULE)


def _schedule_by_table(
    rows: DataFrame, weights: DataFrame, block_docs: int, repeat: bool, seed: int
) -> DataFrame:
    """Schedule rows from a weights table, collecting only the distinct weights to the driver.

    Size-based weights have at most ``sqrt(2 * n)`` distinct values for n documents.
    """
    stream = expr("coalesce(concat('=', source), 'null') AS stream")
    rows = rows.select("document", "draw", stream)
    stream_weights = weights.groupBy(stream).agg(
        first("source").alias("source"),
        expr("max(double(weight)) AS weight"),
        count("*").alias("entries"),
    )
    stream_stats = (
        rows.groupBy("stream")
        .agg(count("*").alias("size"))
        .join(stream_weights.filter("weight != 0"), "stream")
    )
    streams = OrderedRows(stream_stats, ["stream"], ["weight"])
    size_aggs = map(
        expr, ["count(*) AS members", "min(size) AS least", "max(size) AS most"]
    )
    by_weight = streams.rows.groupBy("weight").agg(
        *size_aggs, F.max("entries").alias("entries")
    )
    tier_stats = sorted(by_weight.take(MAX_DISTINCT_WEIGHTS + 1), reverse=True)
    if len(tier_stats) > MAX_DISTINCT_WEIGHTS:
        raise InvalidInputError(
            f"There are over {MAX_DISTINCT_WEIGHTS} different weights. Round them to fewer digits."
        )
    if not all(
        0 < stats.weight < math.inf and stats.entries == 1 for stats in tier_stats
    ):
        raise InvalidInputError(
            "A source can have only one weight, which must be finite and from 0."
        )

    tiers = WeightTiers(
        [stats.weight for stats in tier_stats], [stats.members for stats in tier_stats]
    )
    block_docs = min([block_docs, *(stats.least for stats in tier_stats if repeat)])
    select_end, size_offset = (max, 1) if repeat else (min, 0)
    tier_last_blocks = [
        (select_end(stats.least, stats.most) - size_offset) // block_docs
        for stats in tier_stats
    ]
    max_slots = select_end(
        (tiers.deadline(tier, block) for tier, block in enumerate(tier_last_blocks)),
        default=0,
    )
    tier_rows = [
        (tier_stats[tier].weight, tier, share / tiers.total)
        for tier, share in enumerate(tiers.shares)
    ]
    tier_lookup = rows.sparkSession.createDataFrame(
        pa.table(to_record_batch(tier_rows, _TIERS))
    )
    members = streams.numbered("member").withColumn("member", col("member") - 1)
    members = materialize(members.join(broadcast(tier_lookup), "weight"))
    epochs = col("target_weight") * float(max_slots * block_docs) / col("size")
    if oversampled := members.filter(epochs > MAX_EPOCHS).first():
        raise InvalidInputError(
            f"At these weights, {oversampled.source!r} could be repeated more than {MAX_EPOCHS} times."
        )

    slots, can_broadcast = materialize_and_check_broadcast(
        tiers.schedule(rows.sparkSession, max_slots)
    )
    last_blocks = members.selectExpr(
        "tier", "member", f"(size - {size_offset}) div {block_docs} AS block"
    )
    end_slot = (
        slots.join(last_blocks, last_blocks.columns)
        .agg(F.max("slot") + 1 if repeat else F.min("slot"))
        .first()[0]
        or 0
    )
    sample_counts = (
        slots.filter(f"slot < {end_slot}")
        .groupBy("tier", "member")
        .agg((count("*") * block_docs).alias("draws"))
    )
    members = materialize(
        members.join(sample_counts, ["tier", "member"]).drop(
            "source", "weight", "entries"
        )
    )
    joined = join_lookup(rows, members, "stream", ["draw"], "inner")
    with_stream_id = joined.withColumn(
        "stream", col("member") * len(tier_stats) + col("tier")
    )
    return _assign_blocks(with_stream_id, block_docs, seed).join(
        broadcast(slots) if can_broadcast else slots, last_blocks.columns
    )


def _schedule_by_period(
    rows: DataFrame, weights: Weights, block_docs: int, repeat: bool, seed: int
) -> DataFrame:
    if min(weights.values(), default=0) < 0 or sum(weights.values()) > MAX_PERIOD:
        raise InvalidInputError(
            f"Weights must be from 0 and total at most {MAX_PERIOD}."
        )
    names = list(weights)
    mapped_stream = translate(
        "source",
        {name: stream for stream, name in enumerate(names) if name is not OTHERS},
    )
    stream = coalesce(
        mapped_stream, lit(names.index(OTHERS) if OTHERS in weights else None)
    ).cast("int")
    rows = rows.select("document", "draw", stream.alias("stream")).filter(
        _lookup_by_stream(list(weights.values())) > 0
    )

    row_counts = dict(rows.groupBy("stream").count().collect())
    sizes = [row_counts.get(stream, 0) for stream in range(len(names))]
    shares = [weight if size else 0 for weight, size in zip(weights.values(), sizes)]
    slots = schedule_pfair_period(shares)
    period = max(1, sum(shares))
    block_docs = min([block_docs, *(size for size in sizes if size and repeat)])
    sample_counts = [
        block_docs * n_blocks
        for n_blocks in _count_blocks_drawn(slots, sizes, block_docs, repeat)
    ]
    if oversampled := [
        name
        for name, n_samples, size in zip(names, sample_counts, sizes)
        if n_samples > MAX_EPOCHS * size
    ]:
        raise InvalidInputError(
            f"At these weights, {oversampled} would be repeated more than {MAX_EPOCHS} times."
        )

    with_stats = rows.withColumns(
        {
            "size": _lookup_by_stream(sizes),
            "draws": _lookup_by_stream(sample_counts),
            "share": _lookup_by_stream(shares),
        }
    )
    with_blocks = _assign_blocks(with_stats, block_docs, seed)
    lookup_index = _lookup_by_stream(list(accumulate(shares, initial=0))) + col(
        "block"
    ) % col("share")
    slot_in_period = get(
        constant(
            [slot for source_slots in slots for slot in source_slots], "array<long>"
        ),
        lookup_index.cast("int"),
    )
    return with_blocks.withColumn(
        "slot", expr(f"block div share * {period}") + slot_in_period
    ).withColumns(
        {
            "release": expr(f"block * {period} div share"),
            "deadline": expr(f"((block + 1) * {period} + share - 1) div share"),
            "target_weight": col("share") / period,
        }
    )


def schedule_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one period of ``sum(shares)`` slots, assigned earliest deadline first."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    unreleased = [(0, source) for source, share in enumerate(shares) if share]
    ready = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                ready,
                (math.ceil((len(slots[source]) + 1) * period / shares[source]), source),
            )
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        heapq.heappush(
            unreleased, (len(slots[source]) * period // shares[source], source)
        )
    return slots


def _count_blocks_drawn(
    slots: list[list[int]], sizes: list[int], block_docs: int, repeat: bool
) -> list[int]:
    """Count the blocks each source contributes before the mixture ends."""
    period = max(1, sum(map(len, slots)))

    def get_slot(source_slots: list[int], block: int) -> int:
        return (
            block // len(source_slots) * period
            + source_slots[block % len(source_slots)]
        )

    if repeat:
        end_slot = max(
            (
                get_slot(source_slots, (size - 1) // block_docs) + 1
                for source_slots, size in zip(slots, sizes)
                if source_slots
            ),
            default=0,
        )
    else:
        end_slot = min(
            (
                get_slot(source_slots, size // block_docs)
                for source_slots, size in zip(slots, sizes)
                if source_slots
            ),
            default=0,
        )
    return [
        end_slot // period * len(source_slots)
        + bisect_left(source_slots, end_slot % period)
        for source_slots in slots
    ]


def _lookup_by_stream(values: list[int]) -> Column:
    return get(constant(values, "array<long>"), "stream")


def _assign_blocks(rows: DataFrame, block_docs: int, seed: int) -> DataFrame:
    """Sample ``draws`` rows from each stream of ``size`` rows, adding their ``epoch``, ``turn`` and ``block``."""
    # The serial number only breaks ties between duplicates, so it spreads them across tasks without changing the result.
    with_tiebreakers = rows.withColumns(
        {"tie": xxhash64(to_json("document")), "serial": monotonically_increasing_id()}
    )
    ranked = OrderedRows(
        with_tiebreakers, ["draw", "tie", "serial"], ["stream"], use_all_tasks=True
    ).numbered("rank")
    return (
        ranked.selectExpr(
            "*",
            "explode(sequence(0L, (draws - 1) div size)) AS epoch",
            f"{block_docs} AS block_docs",
        )
        .withColumn(
            "turn",
            col("epoch") * col("size")
            + _shuffle_rank(col("rank") - 1, block_docs, seed),
        )
        .filter("turn < draws")
        .withColumn("block", expr("turn div block_docs"))
    )


def _shuffle_rank(rank: Column, block_docs: int, seed: int) -> Column:
    """Compute a row's position in its epoch with the swap-or-not shuffle (Hoang et al., 2012), which avoids a sort.

    The first few positions are fixed, so the end of one epoch and the start of the next share no rows and a block
    that spans the boundary has no duplicates.
    """
    n_fixed = max(1, block_docs - 1)
    n_shuffled = col("size") - n_fixed

    def swap_or_not(position: Column, round_no: Column) -> Column:
        round_key = xxhash64(lit(seed), "size", "epoch", round_no)
        partner = pmod(pmod(round_key, n_shuffled) - position, n_shuffled)
        return when(
            xxhash64(round_key, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    shuffled_rank = n_fixed + aggregate(
        lit(list(range(SHUFFLE_ROUNDS))), rank - n_fixed, swap_or_not
    )
    return when((col("epoch") == 0) | (rank < n_fixed), rank).otherwise(shuffled_rank)
