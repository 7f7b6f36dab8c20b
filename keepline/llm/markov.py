"""Character-level Markov models that distinguish random strings from ordinary identifiers, in pure Spark SQL."""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    explode,
    get,
    initcap,
    left,
    lit,
    lower,
    nullif,
    pmod,
    position,
    regexp_extract_all,
    replace,
    sha1,
    split,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from keepline.functions.values import constant
from keepline.llm.documents import bounded_sample, text_or_empty

SEPARATORS = "+/_-"
CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, SEPARATORS)
ALPHABET = "".join(CLASSES)
# Number of observed transitions a character needs before its own counts outweigh the character-class prior.
SMOOTHING = 50

MAX_SAMPLED_DOCS = 1_000
MAX_SAMPLES_PER_KIND = 5_000

# Words commonly used in source code identifiers and paths.
CODE_WORDS = """
    abstract access account adapter add api application array async attribute auth backup base block buffer build
    button cache callback change check class click client code column command commit component config connection
    context controller copy count create current customer data database debug default delete dialog directory display
    document download element enable encoding engine error event exception execute export factory field file filter
    find format frame function get global graph group handler hash header height helper http image import index input
    instance interface item java job json key label layout length library limit link list listener load local lock
    log manager map max memory message method model module name network next node null number object offset option
    output package page parse path payment pixel policy pool process product project property provider proxy public
    python query queue read record remove request resource response result retry row schema script search server
    service session set size source stack start state static status stream string switch sync system table task test
    text thread timeout type update url user util validate value version view web widget width window worker write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random string vs. ordinary identifier) for every character transition."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples_df: DataFrame) -> "RandomnessModel":
        """Fit the model from transition counts in ``text``, grouped by the boolean ``is_random`` label.

        Null texts, null labels and characters outside the alphabet are ignored. With no samples, the
        two models are identical and every token scores zero.
        """
        transitions_df = samples_df.select(
            "is_random", explode(_transition_indices(text_or_empty())).alias("step")
        ).dropna()
        counts = {True: Counter(), False: Counter()}
        for is_random, transition_index, count in (
            transitions_df.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][divmod(transition_index, len(ALPHABET))] = count
        log_probs = zip(
            _compute_log_probabilities(counts[True]),
            _compute_log_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(random_logp - ordinary_logp, 3)
                for random_logp, ordinary_logp in log_probs
            )
        )

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, of ``token`` being random rather than an ordinary identifier."""
        return aggregate(
            array_compact(self.gains(token)),
            lit(0.0),
            lambda acc, log_ratio: acc + log_ratio,
        )

    def gains(self, token: Column) -> Column:
        """Return per-character log ratios, null for the first character and for out-of-alphabet transitions."""
        lookup_table = constant(self.log_ratios, "array<double>")
        return transform(
            _transition_indices(token), lambda index: get(lookup_table, index)
        )


def generate_labelled_samples(
    docs: DataFrame,
    max_docs: int = MAX_SAMPLED_DOCS,
    max_per_kind: int = MAX_SAMPLES_PER_KIND,
) -> DataFrame:
    """Generate training samples for a corpus with no labelled secrets, up to ``max_per_kind`` of each of three kinds.

    Negative samples are identifiers in common naming styles, built either from phrases in up to ``max_docs``
    documents (to cover the corpus's languages) or from ``CODE_WORDS``. Positive samples are hash digests in
    encodings commonly used for secret keys.
    """
    sampled_ids_df = bounded_sample(
        docs.select("doc_id"), docs.count(), max_docs, "identifiers"
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_ids_df), "doc_id", "left_semi"
    )
    trigrams = regexp_extract_all(
        text_or_empty(), lit(r"(?<!\S)[a-z]{1,30} [a-z]{1,30} [a-z]{1,30}(?!\S)"), 0
    )
    trigrams_df = (
        texts_df.select(explode(trigrams).alias("phrase"))
        .orderBy(xxhash64("phrase"))
        .limit(max_per_kind)
    )

    seeds_df = docs.sparkSession.range(max_per_kind, numPartitions=1)
    vocabulary = constant(CODE_WORDS, "array<string>")
    sampled_words = [
        get(vocabulary, pmod(F.hash("id", lit(i)), lit(len(CODE_WORDS))))
        for i in range(3)
    ]
    phrases_df = trigrams_df.union(seeds_df.select(concat_ws(" ", *sampled_words)))
    negatives_df = phrases_df.select(
        _generate_identifier(col("phrase")).alias("text"), lit(False).alias("is_random")
    )
    return negatives_df.union(
        seeds_df.select(_generate_random_string(col("id")), lit(True))
    )


def _choose_option(options: list[Column], selector: Column) -> Column:
    return get(array(*options), pmod(selector, lit(len(options))).cast("int"))


def _generate_identifier(phrase: Column) -> Column:
    def choose(salt: str, options: list[Column]) -> Column:
        return _choose_option(options, F.hash(phrase, lit(salt)))

    phrase_hash = F.abs(F.hash(phrase).cast("long"))
    digits = phrase_hash.cast("string")
    date = date_from_unix_date((phrase_hash % 25_000).cast("int")).cast("string")
    digit = left(digits, lit(1))
    number = choose(
        "number", [digit, concat(lit("v"), digit), left(digits, lit(4)), digits, date]
    )
    words = choose("case", [phrase, phrase, initcap(phrase), upper(phrase)])
    numbered = [
        concat_ws(" ", words, number),
        concat_ws(" ", words, number),
        concat_ws(" ", number, words),
    ]
    separator = choose(
        "joint", [lit(sep) for sep in ("", "", "_", "_", "__", "-", "-", "/")]
    )
    return replace(choose("shape", [words] * 4 + numbered), lit(" "), separator)


def _generate_random_string(seed: Column) -> Column:
    hex_digest = sha1(seed.cast("string"))
    base64 = F.base64(unhex(hex_digest))
    base62 = translate(base64, "+/", "")
    url_safe = translate(base64, "+/", "-_")
    encodings = [
        hex_digest,
        upper(hex_digest),
        base64,
        url_safe,
        base62,
        upper(base62),
        lower(base62),
    ]
    return _choose_option(encodings, seed)


def _transition_indices(token: Column) -> Column:
    """Return the lookup index of the transition into each character, or null unless both ends are in the alphabet."""

    def to_flat_indices(char_ids: Column) -> Column:
        return transform(
            char_ids, lambda char_id, i: get(char_ids, i - 1) * len(ALPHABET) + char_id
        )

    char_ids = transform(
        split(token, ""), lambda char: nullif(position(char, lit(ALPHABET)), lit(0)) - 1
    )
    return transform(array(char_ids), to_flat_indices)[0]


def _compute_log_probabilities(counts: Counter) -> list[float]:
    """Return transition log probabilities in row-major order, smoothing rare characters towards their class prior."""
    class_ids = [class_id for class_id, chars in enumerate(CLASSES) for _ in chars]
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_totals[class_ids[prev_char]] += count
        class_transitions[class_ids[prev_char], class_ids[next_char]] += count

    def estimate_probability(prev_char: int, next_char: int) -> float:
        source = class_ids[prev_char]
        target = class_ids[next_char]
        prior = (
            (class_transitions[source, target] + 1)
            / (class_totals[source] + len(CLASSES))
            / len(CLASSES[target])
        )
        return (counts[prev_char, next_char] + SMOOTHING * prior) / (
            char_totals[prev_char] + SMOOTHING
        )

    char_ids = range(len(ALPHABET))
    return [
        math.log(estimate_probability(prev_char, next_char))
        for prev_char in char_ids
        for next_char in char_ids
    ]
