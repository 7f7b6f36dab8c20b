"""Detect and redact keys and passwords using only column expressions, with no shuffle.

Three regex patterns match secrets with a recognisable format. Every long token is also scored with two
character-level Markov models, one of random strings and one of identifiers. A substring is reported as a secret of
kind ``random`` if the log-likelihood ratio strongly favours the random model. This also detects a key embedded in
a name or path, without flagging the surrounding text.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from keepline.llm.documents import text_or_empty
from keepline.llm.markov import SEPARATORS, RandomnessModel

PLACEHOLDER = "[SECRET]"
# Score penalties for a range boundary at a separator and inside an alphanumeric run, respectively.
SEPARATOR_COST, INNER_COST = 2.0, 9.0

_RANGES_SCHEMA = "array<struct<start int, end int>>"
_SPANS_SCHEMA = "array<struct<start int, precedence int, end int, kind string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex matched leftmost without overlap. Group 1 ends the match and is a secret if it meets ``min_length``."""

    kind: str
    regex: str
    min_length: int = 1


BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", r"([0-9a-f]{24,})"),
)
RANDOM_KIND = "random"
# UUIDs look random but are identifiers rather than credentials, so they are masked before scoring.
_UUID = (
    r"(?<![A-Za-z0-9])\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}(?![A-Za-z0-9])"
)
_UUID_LENGTH = 36


@dataclass(frozen=True)
class Sensitivity:
    """Thresholds for a random substring: length, and total and per-character evidence (log-likelihood ratio in nats)."""

    min_length: int = 16
    min_evidence: float = 12.0
    min_evidence_per_character: float = 0.5


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: structs of ``kind``, ``start`` and ``end``, empty if no secrets.

    Offsets are zero-based code points with exclusive ends. A span covers the whole match, so an assignment's span
    starts at its keyword. Spans are sorted by start, then by pattern. Pattern spans may overlap each other; a random
    span is added unless one of them already covers it. Null text has no spans. Rows are scanned independently, even
    with null or duplicate ids, and extra columns are dropped.
    """
    spans = _let(
        text_or_empty(),
        lambda text: _find_secret_spans(text, model, sensitivity, with_keywords=True),
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    placeholder: str = PLACEHOLDER,
    sensitivity: Sensitivity = Sensitivity(),
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``placeholder``.

    In an assignment, the value is redacted and the keyword is kept. Text without secrets, including null, is
    unchanged, as are all other columns.
    """

    def redact(text: Column) -> Column:
        secret_spans = _find_secret_spans(text, model, sensitivity, with_keywords=False)
        return _let(
            secret_spans,
            lambda spans: when(size(spans) > 0, _replace(text, spans, placeholder)),
        )

    return docs.withColumn("text", coalesce(_let(text_or_empty(), redact), "text"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _find_secret_spans(
    text: Column, model: RandomnessModel, sensitivity: Sensitivity, with_keywords: bool
) -> Column:
    def make_range_finder(pattern: SecretPattern) -> Callable[[Column], Column]:
        def get_secret_range(match: Column, length: Column) -> Column:
            start = lit(0) if with_keywords else F.length(match) - length
            return array_compact(
                array(
                    when(length >= pattern.min_length, struct(start, F.length(match)))
                )
            )

        return lambda match: _let(
            F.length(regexp_extract(match, pattern.regex, 1)),
            partial(get_secret_range, match),
        )

    def drop_covered_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != RANDOM_KIND)
                | (span["end"] > max_ends[i]),
            )

        return transform(
            _let(_preceding_max_ends(spans), filter_spans),
            lambda span: span.dropFields("precedence"),
        )

    long_token_regex = rf"(?<![A-Za-z0-9{SEPARATORS}])[A-Za-z0-9{SEPARATORS}]{{{sensitivity.min_length},}}={{0,2}}"
    detectors = [
        (pattern.kind, pattern.regex, make_range_finder(pattern))
        for pattern in BASE_PATTERNS
    ]
    detectors.append(
        (
            RANDOM_KIND,
            long_token_regex,
            lambda token: _find_random_ranges(token, model, sensitivity),
        )
    )
    span_arrays = [
        _extract_match_spans(text, precedence, *detector)
        for precedence, detector in enumerate(detectors)
    ]
    return _let(sort_array(concat(*span_arrays)), drop_covered_spans)


def _find_random_ranges(
    padded_token: Column, model: RandomnessModel, sensitivity: Sensitivity
) -> Column:
    """Find a token's highest-scoring ranges in a single pass. A range that ends the token includes its ``=`` padding."""

    def scan_token(token: Column, gains: Column) -> Column:
        # A character's cost is the penalty for a range that starts right after it or ends right before it.
        costs = transform(split(token, ""), _boundary_cost)
        candidates = _let(
            costs,
            lambda costs: _find_max_sum_ranges(gains, costs, sensitivity.min_evidence),
        )

        def is_secret(candidate: Column) -> Column:
            length = candidate["end"] - candidate["start"]
            threshold = greatest(
                lit(sensitivity.min_evidence),
                sensitivity.min_evidence_per_character * length,
            )
            return (length >= sensitivity.min_length) & (
                candidate["evidence"] >= threshold
            )

        def include_padding(candidate: Column) -> Column:
            is_suffix = candidate["end"] == size(gains)
            return struct(
                candidate["start"],
                when(is_suffix, F.length(padded_token)).otherwise(candidate["end"]),
            )

        max_evidence = aggregate(
            gains, lit(0.0), lambda acc, gain: acc + greatest(gain, lit(0.0))
        )
        ranges = transform(F.filter(candidates, is_secret), include_padding).cast(
            _RANGES_SCHEMA
        )
        return when(max_evidence >= sensitivity.min_evidence, ranges).otherwise(
            array().cast(_RANGES_SCHEMA)
        )

    unpadded = regexp_replace(
        replace(padded_token, lit("=")), _UUID, " " * _UUID_LENGTH
    )
    return _let(
        unpadded, lambda token: _let(model.gains(token), partial(scan_token, token))
    )


def _boundary_cost(character: Column) -> Column:
    return when(character.isin(*SEPARATORS), SEPARATOR_COST).otherwise(INNER_COST)


def _find_max_sum_ranges(gains: Column, costs: Column, max_drop: float) -> Column:
    """Find maximum-sum ranges with Kadane's algorithm, starting a new range once the sum falls by ``max_drop``.

    The state holds the completed ranges (``done``), the best range reaching the current character (``open``), and
    the best range since the last completed one (``best``). A range's score is its evidence minus its boundary costs.
    """

    def get_cost(index: Column) -> Column:
        return coalesce(get(costs, index), lit(0.0))

    def make_range(
        start: Column, end: Column, evidence: Column, score: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            end.alias("end"),
            evidence.alias("evidence"),
            score.alias("score"),
        )

    def make_state(completed: Column, current: Column, best: Column) -> Column:
        return struct(
            completed.alias("done"), current.alias("open"), best.alias("best")
        )

    def update_state(state: Column, gain: Column) -> Column:
        completed = state["done"]
        current = state["open"]
        best = state["best"]
        index = current["end"]
        extended = make_range(
            current["start"],
            index + 1,
            current["evidence"] + gain,
            current["score"] + gain,
        )
        restarted = make_range(index, index + 1, lit(0.0), -get_cost(index - 1))

        def apply_end_cost(candidate: Column) -> Column:
            return candidate.withField(
                "score", candidate["score"] - get_cost(index + 1)
            )

        should_extend = (extended["score"] >= restarted["score"]) & (
            extended["score"] > best["score"] - max_drop
        )
        new_best = when(
            apply_end_cost(extended)["score"] >= best["score"], apply_end_cost(extended)
        ).otherwise(best)
        new_completed = when(
            best["evidence"] >= max_drop, array_append(completed, best)
        ).otherwise(completed)
        return when(should_extend, make_state(completed, extended, new_best)).otherwise(
            make_state(new_completed, restarted, apply_end_cost(restarted))
        )

    range_type = "struct<start int, end int, evidence double, score double>"
    empty_range = struct(*[lit(0)] * 4).cast(range_type)
    initial_state = make_state(
        array().cast(f"array<{range_type}>"), empty_range, empty_range
    )
    return aggregate(
        gains,
        initial_state,
        update_state,
        lambda state: array_append(state["done"], state["best"]),
    )


def _extract_match_spans(
    text: Column,
    precedence: int,
    kind: str,
    regex: str,
    find_ranges: Callable[[Column], Column],
) -> Column:
    """Return the spans within all regex matches. Spark gives no match offsets, so they are summed from lengths."""

    def to_spans(ranges: Column, offset: Column) -> Column:
        def to_span(match_range: Column) -> Column:
            return struct(
                offset + match_range["start"],
                lit(precedence),
                offset + match_range["end"],
                lit(kind),
            )

        return transform(ranges, to_span)

    def resolve_offsets(matches: Column, ranges: Column) -> Column:
        lengths = zip_with(
            split(text, regex),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        ends = _prefix_scan(lengths, lambda left, right: left + right)
        starts = zip_with(ends, matches, lambda end, match: end - F.length(match))
        spans = flatten(array_compact(zip_with(ranges, starts, to_spans))).cast(
            _SPANS_SCHEMA
        )
        return when(
            exists(ranges, lambda match_ranges: size(match_ranges) > 0), spans
        ).otherwise(array().cast(_SPANS_SCHEMA))

    def extract_spans(matches: Column) -> Column:
        return _let(
            transform(matches, lambda match: find_ranges(match).cast(_RANGES_SCHEMA)),
            partial(resolve_offsets, matches),
        )

    return _let(regexp_extract_all(text, lit(regex), 0), extract_spans)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers by stride doubling, as appending would be quadratic."""

    def combine_at_stride(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, combine_at_stride
        )

    return _let(numbers.cast("array<int>"), scan)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end of the preceding spans for each span, plus a final entry covering all spans."""
    return _prefix_scan(array_prepend(spans["end"], 0), greatest)


def _replace(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` in ``text`` with ``placeholder``.

    UTF-32 gives constant-time access to code points. Each slice is prefixed with a byte order mark (BOM) so that
    decoding preserves any BOM in the text itself.
    """

    def extract_gaps(utf32_bytes: Column) -> Column:
        def decode_gap(start: Column, end: Column) -> Column:
            length = coalesce(4 * end, F.length(utf32_bytes)) - 4 * start
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE), substring(utf32_bytes, 4 * start + 1, length)
            )
            return when(length >= 0, decode(with_bom, "UTF-32"))

        return zip_with(_preceding_max_ends(spans), spans["start"], decode_gap)

    return array_join(_let(encode(text, "UTF-32"), extract_gaps), placeholder)
