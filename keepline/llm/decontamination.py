"""Detect benchmark questions in a corpus, even when their numbers, names and units have been changed.

1. Common words are derived from the benchmark: those that appear mostly in lower case and rarely after a number.
   They are used to convert items and documents to templates (see ``templates``). Each is also kept verbatim,
   without slots.
2. Sliding windows of both forms are hashed. Document windows that pass a Bloom filter of the benchmark's windows are
   merged into *candidate spans*, keyed by the ``stretch`` column. Spans are deduplicated, so a passage shared by many
   documents is evaluated only once.
3. Span windows are joined to item windows. Consecutive matches with the same item form a *passage*; template matches
   must also align with the item position by position.
4. A sufficiently long passage is a leak if its slots are consistent: values repeated in the item are repeated at the
   same positions in the document, and distinct names stay distinct. A single conflict rules the passage out.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.llm import tokens as trait
from keepline.llm.arrays import to_record_batch, find_run_starts, window_hashes
from keepline.llm.bloom import BloomFilter
from keepline.llm.documents import (
    ROW_KEY_COLUMNS,
    row_key,
    text_or_empty,
    exclude_by_row_key,
)
from keepline.llm.templates import NAME, WORD, Template, classify_token_roles
from keepline.llm.tokens import Tokens, tokenise
from keepline.operators.lookup import join_lookup
from keepline.operators.rows import first_per_key
from keepline.sources.scratch import materialize, materialize_and_count

WINDOW_TOKENS = 8
PASSAGE_TOKENS = 13
MIN_TEMPLATE_TOKENS = 5
MIN_PLAIN_WORDS = 3
MAX_GAP_TOKENS = 3
# A word that follows a number at least once per this many plain uses is treated as a unit or counted noun.
USES_PER_COUNT = 4
TEXT_BATCH_SIZE = 128

# ``expected`` holds the item's back-reference distances, with -1 where the document is unconstrained. Both masks have
# one bit per window position, least significant bit first.
_ITEM_WINDOW_SCHEMA = """item_id long, item long, verbatim boolean, item_tokens long, lead long, hash long,
    expected array<long>, plain_mask long, character_mask long"""
_CANDIDATE_SPAN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ROW_KEY_COLUMNS]
    + [("stretch", pa.binary())]
    + [(name, pa.list_(pa.int64())) for name in ("places", "hashes", "back")]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_tokens: int = PASSAGE_TOKENS,
    min_plain_words: int = MIN_PLAIN_WORDS,
    min_item_tokens: int = 1,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the supporting evidence.

    A document is contaminated if it contains ``passage_tokens`` tokens of a benchmark ``text``, or all of a shorter
    one, however short. Case and punctuation are ignored, and in scripts without spaces two characters count as
    one token. Raise ``min_item_tokens`` to exclude items that are too short to be distinctive. An item
    with no tokens, such as a null one, matches nothing.

    A passage with different slot values matches only if it also has at least ``min_plain_words`` non-slot words, since
    placeholders alone match any table. Items with fewer than five words and slots must match verbatim, as must those
    with fewer than eight that contain a name: otherwise "X was born in 1879" would match any biography.

    ``leaked_tokens`` is the length of the longest passage. ``reparameterised`` is true if changed values hide the leak
    from a verbatim comparison. ``item_ids`` lists every item that contaminates the document on its own, including
    items that duplicate or are contained in another. If the document is contaminated only by verbatim fragments of
    several items combined, it lists those items.

    A null text is treated as empty and is clean. Every row is evaluated on its own full text, even if its ID is null
    or duplicated, and other columns are dropped. With an empty benchmark, all documents are clean.
    """
    leaks = _find_leaks(
        docs, benchmark, passage_tokens, min_plain_words, min_item_tokens
    )
    return (
        docs.select("doc_id", *row_key())
        .join(
            materialize(_aggregate_leaks(leaks, ROW_KEY_COLUMNS)),
            ROW_KEY_COLUMNS,
            "left",
        )
        .selectExpr(
            "doc_id",
            "tokens IS NOT NULL AS contaminated",
            "coalesce(tokens, 0) AS leaked_tokens",
            "coalesce(NOT verbatim, false) AS reparameterised",
            "sort_array(IF(size(item_ids) > 0, item_ids, coalesce(pieces, array()))) AS item_ids",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_tokens: int = PASSAGE_TOKENS,
    min_plain_words: int = MIN_PLAIN_WORDS,
    min_item_tokens: int = 1,
) -> DataFrame:
    """Return the documents that ``find_contamination`` does not flag, with all their columns."""
    leaks = _find_leaks(
        docs, benchmark, passage_tokens, min_plain_words, min_item_tokens
    )
    return exclude_by_row_key(docs, leaks.select(ROW_KEY_COLUMNS).distinct())


def _find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_tokens: int,
    min_plain_words: int,
    min_item_tokens: int,
) -> DataFrame:
    """Return one row for each contaminated span of each document."""
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    items = items.withColumn("item", xxhash64("item_id", "text"))
    common_words = _build_common_word_filter(items)
    generate_windows = partial(
        _generate_item_windows, ordinary=common_words, min_item_tokens=min_item_tokens
    )
    index, n_windows = materialize_and_count(
        items.mapInArrow(generate_windows, _ITEM_WINDOW_SCHEMA).distinct()
    )
    lengths = dict(
        index.groupBy("verbatim")
        .agg(sort_array(collect_set(size("expected"))))
        .collect()
    )

    window_filter = BloomFilter.of(index, n_windows)
    extract_spans = partial(
        _extract_candidate_spans,
        ordinary=common_words,
        likely=window_filter,
        lengths=lengths,
        min_plain_words=min_plain_words,
    )
    texts = docs.select(*row_key(), text_or_empty().alias("text"))
    spans = materialize(
        texts.mapInArrow(extract_spans, from_arrow_schema(_CANDIDATE_SPAN_SCHEMA))
    )

    window_sql = f"struct(place, hashes[number] AS hash, slice(back, int(place) + 1, {WINDOW_TOKENS}) AS back)"
    distinct_spans = first_per_key(
        spans.drop(*ROW_KEY_COLUMNS), ["stretch"], ["stretch"]
    )
    windows = distinct_spans.selectExpr(
        "stretch", f"inline(transform(places, (place, number) -> {window_sql}))"
    )
    matches = join_lookup(
        windows.toDF("stretch", "place", "hash", "back"),
        index,
        "hash",
        ["stretch"],
        "inner",
    )
    leaked_passages = _merge_matches_into_passages(matches).where(
        f"""(tokens >= item_tokens OR tokens - characters / 2 >= {passage_tokens})
        AND (verbatim OR plain_words >= {min_plain_words}) AND NOT coalesce(conflict_since >= start, false)"""
    )
    evidence = leaked_passages.selectExpr(
        "stretch",
        "least(tokens, item_tokens) AS tokens",
        "verbatim",
        "IF(item IS NULL, array(), item_ids) AS item_ids",
        "IF(item IS NULL, item_ids, array()) AS pieces",
    )
    span_leaks = materialize(_aggregate_leaks(evidence, ["stretch"]))
    return join_lookup(
        spans.select(*ROW_KEY_COLUMNS, "stretch"),
        span_leaks,
        "stretch",
        ROW_KEY_COLUMNS,
        "inner",
    )


def _merge_matches_into_passages(matches: DataFrame) -> DataFrame:
    """Merge matches across small gaps. Verbatim matches are also merged across items, under a null ``item``.

    When a slot's back-reference distance differs from the item's, the conflict involves the nearer of the two
    referenced positions. It counts only if that position, ``conflict_since``, lies within the passage.
    """
    min_distance_sql = "least(nullif(wanted, 0), nullif(back[at], 0))"
    conflicts_sql = f"transform(expected, (wanted, at) -> IF(wanted NOT IN (-1, back[at]), place + at - {min_distance_sql}, NULL))"
    aligned = matches.withColumn(
        "item", expr("explode(IF(verbatim, array(item, NULL), array(item)))")
    ).selectExpr(
        "*",
        "IF(verbatim, 0, place - lead) AS shift",
        "place + size(expected) AS end",
        f"{conflicts_sql} AS conflicts",
    )
    partition_cols = ["stretch", "verbatim", "item", "shift"]
    window_spec = Window.partitionBy(partition_cols).orderBy("place", "end")
    with_prev_end = aligned.withColumn(
        "reach",
        F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
    )
    passage_id = F.sum(
        expr(f"int(reach IS NULL OR place > reach + {MAX_GAP_TOKENS})")
    ).over(window_spec)
    overlap_sql = "int(greatest(place, reach) - place)"
    return (
        with_prev_end.withColumn("passage", passage_id)
        .groupBy(*partition_cols, "passage")
        .agg(
            expr("min(place) AS start"),
            expr(f"sum(greatest(0, end - place - {overlap_sql})) AS tokens"),
            expr(
                f"sum(bit_count(shiftright(plain_mask, {overlap_sql}))) AS plain_words"
            ),
            expr(
                f"sum(bit_count(shiftright(character_mask, {overlap_sql}))) AS characters"
            ),
            expr("max(array_max(conflicts)) AS conflict_since"),
            expr("min(IF(item IS NULL, NULL, item_tokens)) AS item_tokens"),
            expr("collect_set(item_id) AS item_ids"),
        )
    )


def _aggregate_leaks(leaks: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's longest leak, whether any is verbatim, and all item IDs. No group exceeds one document."""
    id_aggs = [
        array_distinct(flatten(collect_set(name))).alias(name)
        for name in ("item_ids", "pieces")
    ]
    return leaks.groupBy(group_cols).agg(
        F.max("tokens").alias("tokens"), F.max("verbatim").alias("verbatim"), *id_aggs
    )


def _build_common_word_filter(items: DataFrame) -> BloomFilter:
    def extract_roles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _tokenise_batches(batches):
            _, is_counted, is_named = classify_token_roles(tokens)
            is_plain = ~is_counted & ~tokens.have(trait.CAPITALISED)
            stems = tokens.stems.view(np.int64)
            yield pa.record_batch(
                {
                    "hash": stems,
                    "plain": is_plain,
                    "counted": is_counted,
                    "named": is_named,
                }
            )

    words = items.mapInArrow(
        extract_roles, "hash long, plain boolean, counted boolean, named boolean"
    ).groupBy("hash")
    is_common_sql = f"count_if(plain) > greatest(count_if(named), {USES_PER_COUNT} * count_if(counted)) AS is_ordinary"
    return BloomFilter.of(
        *materialize_and_count(words.agg(expr(is_common_sql)).where("is_ordinary"))
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for start in range(0, len(batch), TEXT_BATCH_SIZE):
            sub_batch = batch[start : start + TEXT_BATCH_SIZE]
            yield sub_batch.drop_columns("text"), tokenise(
                sub_batch["text"].to_pylist()
            )


def _build_template(tokens: Tokens, ordinary: BloomFilter, verbatim: bool) -> Template:
    return (
        Template.verbatim(tokens)
        if verbatim
        else Template.with_slots(tokens, ordinary.passing(tokens.stems))
    )


def _hash_template_windows(
    template: Template, verbatim: bool, length: int
) -> np.ndarray:
    return window_hashes(template.symbols, length, 2 * length + verbatim).view(np.int64)


def _generate_item_windows(
    batches: Iterator[pa.RecordBatch], ordinary: BloomFilter, min_item_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sliding windows of all items. An item shorter than a window yields one window of its own length."""
    for keys, tokens in _tokenise_batches(batches):
        is_eligible = np.bincount(tokens.owners, minlength=len(keys)) >= min_item_tokens
        for verbatim in (True, False):
            template = _build_template(tokens, ordinary, verbatim)
            item_idx = template.owners
            has_name = np.isin(item_idx, item_idx[template.kinds == NAME])
            sizes = np.bincount(item_idx)[item_idx]
            offsets = np.arange(len(item_idx)) - item_idx.searchsorted(item_idx)
            item_bounds = pairwise([*find_run_starts(item_idx), len(item_idx)])
            expected = np.array(
                [
                    dist
                    for bounds in item_bounds
                    for dist in template.distances_back(*bounds)
                ],
                np.int64,
            )
            expected[(expected == 0) & (template.kinds != NAME)] = -1
            window_lengths = np.where(
                has_name, WINDOW_TOKENS, np.minimum(sizes, WINDOW_TOKENS)
            )
            for length in range(
                1 if verbatim else MIN_TEMPLATE_TOKENS, WINDOW_TOKENS + 1
            ):
                starts = np.flatnonzero(
                    (window_lengths == length)
                    & (offsets + length <= sizes)
                    & is_eligible[item_idx]
                )
                token_idx = starts[:, None] + np.arange(length)
                bits = 2 ** np.arange(length)
                columns = {
                    "verbatim": np.full(len(starts), verbatim),
                    "item_tokens": sizes[starts],
                    "lead": offsets[starts] * (not verbatim),
                    "hash": _hash_template_windows(template, verbatim, length)[starts],
                    "expected": pa.array(
                        expected[token_idx].tolist(), pa.list_(pa.int64())
                    ),
                    "plain_mask": (template.kinds[token_idx] == WORD) @ bits,
                    "character_mask": template.is_character[token_idx] @ bits,
                }
                yield pa.record_batch(
                    dict(zip(keys.schema.names, keys.take(item_idx[starts]).columns))
                    | columns
                )


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch],
    ordinary: BloomFilter,
    likely: BloomFilter,
    lengths: Mapping[bool, Sequence[int]],
    min_plain_words: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct candidate spans, keyed by a digest of everything the leak check depends on."""
    for keys, tokens in _tokenise_batches(batches):
        row_keys, spans = list(zip(*keys.to_pydict().values())), {}
        for verbatim, window_lengths in lengths.items():
            template = _build_template(tokens, ordinary, verbatim)
            for positions, hashes, end in _find_window_chains(
                template, verbatim, window_lengths, likely
            ):
                start = positions[0]
                if (
                    verbatim
                    or np.count_nonzero(template.kinds[start:end] == WORD)
                    >= min_plain_words
                ):
                    content = (
                        (positions - start).tolist(),
                        hashes.tolist(),
                        template.distances_back(start, end),
                    )
                    spans[
                        *row_keys[template.owners[start]],
                        xxhash.xxh3_128_digest(repr(content).encode()),
                    ] = content
        yield to_record_batch(
            [(*key, *content) for key, content in spans.items()], _CANDIDATE_SPAN_SCHEMA
        )


def _find_window_chains(
    template: Template, verbatim: bool, lengths: Sequence[int], likely: BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the window positions, hashes and end offset of each run of nearby Bloom filter hits within one text."""
    doc_idx, windows = template.owners, []
    for length in lengths:
        hashes = _hash_template_windows(template, verbatim, length)
        starts = likely.passing(hashes)
        starts = starts[doc_idx[starts] == doc_idx[starts + length - 1]]
        windows.append(np.stack([starts, starts + length, hashes[starts]]))
    windows = np.concatenate(windows, axis=1)
    starts, ends, hashes = windows[:, np.argsort(windows[0], kind="stable")]
    max_ends = np.maximum.accumulate(ends)
    is_chain_start = np.diff(doc_idx[starts], prepend=-1) != 0
    is_chain_start[1:] |= starts[1:] > max_ends[:-1] + MAX_GAP_TOKENS
    for chain_start, chain_end in pairwise(
        [*np.flatnonzero(is_chain_start), len(starts)]
    ):
        yield starts[chain_start:chain_end], hashes[chain_start:chain_end], max_ends[
            chain_end - 1
        ]
