"""Tests for article extraction, using synthetic pages with layouts the decision tree was not trained on."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from keepline.errors import InvalidInputError
from keepline.llm import queries
from keepline.llm.html_blocks import FEATURES, SHALLOW_FEATURES, extract_text_blocks
from keepline.llm.html_examples import (
    ARTICLE_WORD,
    generate_example_blocks,
    generate_example_page,
)
from keepline.llm.html_extraction import BlockClassifier
from tests.llm.corpora import sort_rows, prose, with_conflicting_columns

FIRST = prose(1, 70)
SECOND = prose(2, 45)
NOISE = prose(3, 14)
MENU = '<ul><li><a href="/a">Home</a><li><a href="/b">Latest news</a><li><a href="/c">About</a></ul>'
EXPECTED_TEXT_BY_PAGE = {
    None: "",
    "": "",
    "R&amp;D &amp": "R&D &",
    "<p>Cut off " + '<a href="' * 50_000: "Cut off",
    f"a &#{'9' * 5_000}; b": "a \N{REPLACEMENT CHARACTER} b",
    "<html><head><title>Nothing</title><body><nav>Only a menu</nav>": "",
    f"<p>{FIRST}<![odd]]><!-- <p>{NOISE}</p> --></div></p></b>": FIRST,
    f"<article>{'<div>' * 5_000}<p>{prose(4, 50_000)}": prose(4, 50_000),
    f"""<script>let p = "</p><p>";</script><nav>{MENU}</nav><article><h1>A&nbsp;&amp;\n B</h1><p><b>{FIRST}<br>end
    <p>Ja.<p>un<i>broken</i> &lt;b&gt; &#233;<style>p {{}}</style><p hidden>{NOISE}</article><footer>{NOISE}""": (
        f"A & B {FIRST} end Ja. unbroken <b> é"
    ),
    f"""<body class="has-sidebar"><div id="topNav">{MENU}</div><div class="consent-box">{prose(5, 40)}</div>
    <div class="story-body"><h1>Title</h1><p>{FIRST}</p><div class="promo">{NOISE}</div><p>{SECOND}</p></div>
    <div id="reader-comments"><div><p>{prose(6, 300)}</p></div></div><form>{NOISE}<input></form>""": (
        f"Title {FIRST} {SECOND}"
    ),
    f"""<div class="x1">{MENU}</div><div class="x2">{NOISE}</div><div class="x3"><h1>Title</h1><p>{FIRST}</p>
    <p>Short one.</p><p>{SECOND} <a href="/more">More</a></p></div><div class="x4"><p>{NOISE}</p>{MENU}</div>""": (
        f"Title {FIRST} Short one. {SECOND} More"
    ),
}
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
WHOLE = f"Title {FIRST} {SECOND}"
MISLEADING_PAGES = {
    f'<div class="layout has-sidebar"><article><h2>Title</h2>{BODY}</article></div>': WHOLE,
    f'<div class="sidebar-right"><div>{MENU}</div><div><h1>Title</h1>{BODY}</div></div><footer>{NOISE}': WHOLE,
    f'<h1>Title</h1><article class="post category-social">{BODY}</article>': WHOLE,
    f'<h1>Title</h1><article class="social">{BODY}</article>': WHOLE,
    f'<article class="post comments-open"><h1>Title</h1>{BODY}</article><aside>{prose(5, 240)}</aside>': WHOLE,
    f'<div class="post-title"><h1>Title</h1></div><div class="body">{BODY}</div><footer>{NOISE}': WHOLE,
    f'<nav>{MENU}</nav><article><h1><a href="/here">Title</a></h1>{BODY}</article>': WHOLE,
    f"<form><nav>{MENU}</nav><div><h1>Title</h1>{BODY}</div><footer>{NOISE}</footer></form>": WHOLE,
    f"<article><header><h1>Title</h1></header>{BODY}<footer>{NOISE}</footer></article>": WHOLE,
    f'<article><h1>Title</h1><p>{FIRST}<section id="discussion"><h2>Discussion</h2><p>{SECOND}</section></article>': (
        f"Title {FIRST} Discussion {SECOND}"
    ),
    f'<article><h1>Title</h1>{BODY}</article><section id="discussion"><p>{prose(5, 60)}</p></section>': WHOLE,
    f'<article><h1>Title</h1>{BODY}<section id="comments"><article><p>{prose(5, 60)}</article></section>': WHOLE,
    f"""<article><h1>Title</h1><p>{FIRST} <span class="advert">Buy <span>this</span> now</span></p>
    <ins class="ad">{NOISE}</ins><p>{SECOND}<span hidden>{NOISE}</span></p></article>""": WHOLE,
    f'<article><h1>Title</h1><p>{FIRST}<ins class="ad">{NOISE}</ins> {SECOND}<span hidden>Cut off</article>': WHOLE,
    f'<article><h1>Title</h1><p>{FIRST}</p><pre>x <span class="comment"># y</span></pre><p>{SECOND}</p></article>': (
        f"Title {FIRST} x # y {SECOND}"
    ),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return BlockClassifier.fit(generate_example_blocks(spark))


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def strip_semantic_markup(page):
    """Replace every structural element with a bare ``div``, dropping its class, id and other attributes."""
    return re.sub(
        r"<(/?)(?:article|aside|div|footer|form|header|main|nav|section)\b[^>]*>",
        r"<\1div>",
        page,
    )


def read_articles(data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    articles = (
        re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        for page in pages
    )
    return list(
        zip(
            pages,
            (
                " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
                for article in articles
            ),
        )
    )


def test_extracts_text_from_edge_cases_and_unseen_layouts(spark, classifier):
    rows = [
        (index or None, None, page) for index, page in enumerate(EXPECTED_TEXT_BY_PAGE)
    ]
    rows.append(rows[-1])
    result_df = classifier.extract(
        with_conflicting_columns(make_pages_df(spark, rows)).withColumn(
            "text", lit("not ours")
        )
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (page_id, url, EXPECTED_TEXT_BY_PAGE[page]) for page_id, url, page in rows
    )


def test_keeps_articles_with_misleading_markup_and_removes_inline_ads(
    spark, classifier
):
    result_df = classifier.extract(
        make_pages_df(
            spark,
            [(page_id, None, page) for page_id, page in enumerate(MISLEADING_PAGES)],
        )
    )
    assert (
        dict(zip(MISLEADING_PAGES, (row.text for row in sorted(result_df.collect()))))
        == MISLEADING_PAGES
    )


def test_extraction_without_semantic_markup_requires_shallow_features(
    spark, classifier, medium_tables
):
    cases = read_articles(medium_tables)
    pages_df = make_pages_df(
        spark,
        [
            (page_id, None, strip_semantic_markup(page["html"]))
            for page_id, (page, _) in enumerate(cases)
        ],
    )

    def compute_exact_match_rate(model):
        actual = sorted(model.extract(pages_df).collect())
        return sum(row.text == text for row, (_, text) in zip(actual, cases)) / len(
            cases
        )

    ablated_classifier = BlockClassifier.fit(
        generate_example_blocks(spark).withColumns(
            dict.fromkeys(SHALLOW_FEATURES, lit(0.0))
        )
    )
    assert all(f"block.{name} " in classifier.condition for name in SHALLOW_FEATURES)
    assert (
        compute_exact_match_rate(classifier) >= 0.9
        and compute_exact_match_rate(ablated_classifier) < 0.5
    )


def test_word_recall_and_precision_on_held_out_pages(spark, classifier):
    held_out_pages = [generate_example_page(10**6 + seed) for seed in range(300)]
    actual = classifier.extract(
        make_pages_df(spark, [(None, None, page) for page in held_out_pages])
    ).collect()
    extracted_counts = Counter(word for row in actual for word in row.text.split())
    n_article_words = sum(
        text.count(ARTICLE_WORD)
        for page in held_out_pages
        for text, *_ in extract_text_blocks(page)
    )
    assert (
        extracted_counts[ARTICLE_WORD] >= 0.97 * n_article_words
        and extracted_counts[ARTICLE_WORD] >= 0.95 * extracted_counts.total()
    )


def test_handles_empty_input(spark, classifier):
    assert classifier.extract(make_pages_df(spark, [])).collect() == []


def test_blocks_include_features_of_adjacent_blocks():
    blocks = extract_text_blocks(
        '<p>one <a href="/">two</a></p><p>a b c</p><a href="/">x</a>'
    )
    assert blocks[1][:7] == ("a b c", 3, 0, 2, 0.5, 1, 1)


def test_fit_learns_from_labels_and_rejects_empty_training_data(spark):
    rows = [
        (n_words < 4, float(n_words), *[0.0] * (len(FEATURES) - 1))
        for n_words in list(range(8)) * 10
    ]
    labelled_df = spark.createDataFrame(rows, ["is_article", *FEATURES])
    pages_df = make_pages_df(spark, [(1, "u", f"<p>{FIRST}</p><nav>so short</nav>")])
    assert BlockClassifier.fit(labelled_df).extract(pages_df).first().text == "so short"
    with pytest.raises(InvalidInputError):
        BlockClassifier.fit(labelled_df.filter("words < 0"))


def test_query_returns_exact_article_text(spark, medium_tables):
    expected = [
        (page["page_id"], page["url"], text, len(text))
        for page, text in read_articles(medium_tables)
    ]
    assert sort_rows(queries.page_texts(spark, medium_tables).collect()) == sort_rows(
        expected
    )
