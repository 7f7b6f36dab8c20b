"""Test regex spans against Python's ``re`` and evaluate the Markov models on unseen strings.

All keys and passwords in this file are fake.
"""

import hashlib
import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from keepline.llm import queries
from keepline.llm.markov import CLASSES, RandomnessModel, generate_labelled_samples
from keepline.llm.secret_scans import Sensitivity, redact_secrets, scan_secrets
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_documents,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zk2XvB9mWp4RtY8cLd3HsN"
IDENTIFIERS = """
    getUserAccountBalance maximum_reconnect_attempts DEFAULT_SOCKET_TIMEOUT_MS internationalization
    src/main/resources/templates 4111111111111111 Donaudampfschifffahrt quarterly-report-2024 AbstractSingletonProxyBean
    2024-03-12_10-22-31 123e4567-e89b-12d3-a456-426614174000
""".split()


def reference_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    corpus = documents(
        spark, [*make_edge_case_rows(), *((i, prose(i, 200)) for i in range(30))]
    )
    return RandomnessModel.fit(generate_labelled_samples(corpus))


def test_regex_spans_match_reference_on_edge_cases(spark, model):
    fragments = [
        "Token",
        "api_key",
        "APIKEY",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["short", "longer", HEX[:12], ACCESS[:10]]
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(150)]
    rows += [
        *make_edge_case_rows(),
        (200, "token=token: abcdefg"),
        (201, f"é token = '{HEX}' {ACCESS} " * 3_000),
    ]
    actual = scan_secrets(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    regex_spans = [
        (doc_id, [(kind, start, end) for start, end, kind in spans if kind != "random"])
        for doc_id, spans in actual
    ]
    assert sort_rows(regex_spans) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_assignment_span_covers_keyword_and_value(spark, model):
    cases = {
        "é my_Password = 'hunter22'": [(5, 25, "assign")],
        "password=short": [],
        f"token:{HEX}": [(0, 38, "assign"), (6, 38, "hex")],
        f"secret={RANDOM} {RANDOM}": [(0, 31, "assign"), (32, 56, "random")],
    }
    actual = sorted(scan_secrets(documents(spark, enumerate(cases)), model).collect())
    assert [row.spans for row in actual] == list(cases.values())


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 44)))
        for alphabet in alphabets * 60
    ]
    texts = [f"é {token}." for token in IDENTIFIERS + keys] + [prose(99, 3_000)]
    spans = [
        row.spans
        for row in sorted(
            scan_secrets(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert spans[: len(IDENTIFIERS)] + spans[-1:] == [[]] * (len(IDENTIFIERS) + 1)
    detected = [
        doc_spans == [(2, 2 + len(key), "random")]
        for doc_spans, key in zip(spans[len(IDENTIFIERS) :], keys)
    ]
    assert sum(detected) >= 0.95 * len(keys)


def test_extracts_key_embedded_in_longer_token(spark, model):
    short_key, uuid = RANDOM[:20], IDENTIFIERS[-1]
    cases = {
        "my_service_account_production_credential_{}": [short_key],
        "https://example.com/api/v1/{}/download": [RANDOM],
        "hooks/services/{}/payment/request/handler/status/{}": [
            short_key,
            RANDOM[::-1],
        ],
        f"users/{uuid}/{{}}": [f"{RANDOM}=="],
        f"users/{uuid}/settings": [],
        "{}": [f"ab/{RANDOM}+x9"],
    }
    texts = [template.format(*keys) for template, keys in cases.items()]
    actual = sorted(scan_secrets(documents(spark, enumerate(texts)), model).collect())
    assert [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, actual)
    ] == [*cases.values()]
    assert (
        scan_secrets(
            documents(spark, [(1, RANDOM[:12])]), model, Sensitivity(min_length=10)
        )
        .first()
        .spans
    )


def test_log_likelihood_ratio_matches_reference_markov_models(spark):
    samples = generate_labelled_samples(
        documents(spark, [(1, prose(1, 900))]), max_per_kind=300
    )
    bigrams_by_label = {True: [], False: []}
    for text, is_random in samples.collect():
        bigrams_by_label[is_random] += pairwise(text.rstrip("="))

    def get_char_class(char):
        return next(members for members in CLASSES if char in members)

    def log_probability(bigrams, first, second):
        class_successors = [
            target for source, target in bigrams if source in get_char_class(first)
        ]
        char_successors = [target for source, target in bigrams if source == first]
        prior = (
            sum(target in get_char_class(second) for target in class_successors) + 1
        ) / (len(class_successors) + len(CLASSES))
        return math.log(
            (char_successors.count(second) + 50 * prior / len(get_char_class(second)))
            / (len(char_successors) + 50)
        )

    tokens = [RANDOM, HEX, *IDENTIFIERS[:4]]
    fitted_model = RandomnessModel.fit(samples)
    actual = (
        spark.range(1)
        .select([fitted_model.log_likelihood_ratio(lit(token)) for token in tokens])
        .first()
    )
    for token, ratio in zip(tokens, actual):
        random_log_prob, natural_log_prob = (
            sum(
                log_probability(bigrams_by_label[label], *bigram)
                for bigram in pairwise(token)
            )
            for label in bigrams_by_label
        )
        assert ratio == pytest.approx(random_log_prob - natural_log_prob, abs=0.02)


def test_query_lists_injected_keys_after_regex_spans(spark, tmp_path):
    rng = random.Random(2)
    templates = ["{}", "backup_storage_account_{}", "https://example.org/files/{}/view"]
    rows, expected = [], []
    for doc_id in range(90):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        text = f"{HEX} é {prose(doc_id, 40)} {templates[doc_id % 3].format(key)} {prose(doc_id, 5)}"
        rows.append((doc_id, text))
        expected.append(
            f"hex:0:32,random:{text.index(key)}:{text.index(key) + len(key)}"
        )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = [
        row.spans
        for row in sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    ]
    assert sum(map(str.__eq__, actual, expected)) >= 0.95 * len(rows)


def test_redaction_replaces_each_secret_once(spark, model):
    cases = {
        None: None,
        "": "",
        "no secret here": "no secret here",
        HEX: "[SECRET]",
        f'\ufeff😀 token = "{HEX}"\ufeff {RANDOM}, {ACCESS}': '\ufeff😀 token = "[SECRET]"\ufeff [SECRET], [SECRET]',
        f"password: x.{HEX}.{HEX}.y é": "password: [SECRET] é",
    }
    docs = with_conflicting_columns(documents(spark, enumerate(cases)))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())


def test_log_likelihood_ratio_is_zero_without_valid_samples(spark):
    samples = spark.createDataFrame(
        [(None, True), ("abc", None), ("é", False)], "text string, is_random boolean"
    )
    assert (
        spark.range(1)
        .select(RandomnessModel.fit(samples).log_likelihood_ratio(lit(RANDOM)))
        .first()[0]
        == 0
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        scan_secrets(
            docs, RandomnessModel.fit(generate_labelled_samples(docs))
        ).collect()
        == []
    )


def test_query_hashes_regex_spans_without_python_udf_or_shuffle(spark, medium_tables):
    findings_df = queries.secret_findings(spark, medium_tables)
    assert not re.search(
        "Python|Arrow|Exchange",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
    expected = []
    for doc_id, text in read_documents(medium_tables):
        spans = reference_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind, *_ in SECRET_PATTERNS
                ),
                digest,
            )
        )
    assert sort_rows(row[:5] for row in findings_df.collect()) == sort_rows(expected)
