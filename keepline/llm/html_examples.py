"""Synthetic training data for the block classifier, used when no labelled data is provided.

Each page is assembled from common page components of random size. Some pages identify every component with a semantic
tag or class name, some only a few, and many none at all. Others have misleading markup, such as an article inside a
form or a section whose topic matches a boilerplate keyword. This forces the classifier to use the shallow text
features and to learn when markup hints are reliable.

Features do not depend on the words themselves, so each placeholder word encodes its block's label.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from keepline.llm.arrays import to_record_batch
from keepline.llm.html_blocks import FEATURES, extract_text_blocks

ARTICLE_WORD, FRAME_WORD = "article", "frame"
NUM_EXAMPLE_PAGES = 4_000

_LABELLED_BLOCK_SCHEMA = pa.schema(
    [("is_article", pa.bool_()), *((name, pa.float64()) for name in FEATURES)]
)


def generate_example_blocks(
    spark: SparkSession, n_pages: int = NUM_EXAMPLE_PAGES
) -> DataFrame:
    """Generate block features and ``is_article`` labels from synthetic pages. The output is deterministic."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (
                block
                for seed in batch["id"].to_pylist()
                for block in extract_text_blocks(generate_example_page(seed))
            )
            yield to_record_batch(
                [(ARTICLE_WORD in text, *features) for text, *features in blocks],
                _LABELLED_BLOCK_SCHEMA,
            )

    return spark.range(n_pages).mapInArrow(
        generate_batches, from_arrow_schema(_LABELLED_BLOCK_SCHEMA)
    )


def generate_example_page(seed: int) -> str:
    """Generate a synthetic page in which every word is either ``ARTICLE_WORD`` or ``FRAME_WORD``."""
    return _PageGenerator(random.Random(seed)).page()


class _PageGenerator:
    """Generator for one page's components. Semantic markup coverage and the paragraph tag are chosen once per page."""

    def __init__(self, rng: random.Random):
        self.choose = rng
        self.marked_share = rng.choice([0, 0, 0.6, 1, 1])
        self.is_fully_marked = self.marked_share == 1
        self.article_mark = rng.choice(
            [*["article"] * 3, "main", ".content", ".post", ".post social", ".text"]
        )
        self.p, self.h1, self.h2 = rng.choice(
            [("p", "h1", "h2")] * 8 + [("p", "h2", "h3"), ("div", "h1", "h2")]
        )

    def page(self) -> str:
        if self.choose.random() < 0.12:
            return self.choose.choice(
                [self.article, self.article, self.paragraph, self.bare_text]
            )()
        top = self.some(
            (0.2 * self.is_fully_marked, self.notice),
            (0.4, self.masthead),
            (0.8, self.menu),
        )
        top += self.some((0.1, self.notice), (0.3, self.advert))
        if self.is_fully_marked and self.choose.random() < 0.05:
            return top + self.some((0.5, self.footer))
        after_article = self.some(
            (0.2, self.link_list), (0.15, self.teasers), (0.3, self.comments)
        )
        after_article += self.some((0.1, self.advert), (0.1, self.form))
        columns = [self.article() + after_article, self.some((0.3, self.sidebar))]
        if self.choose.random() < 0.3:
            columns[0] = self.marked(columns[0], "main", ".content")
        body = "".join(columns[:: self.choose.choice([1, 1, -1])])
        if self.choose.random() < 0.2:
            body = self.marked(
                body, "form", ".sidebar-left", ".nav-top", ".header-fixed"
            )
        return top + body + self.some((0.8, self.footer))

    def article(self) -> str:
        title = (
            self.link(ARTICLE_WORD)
            if self.choose.random() < 0.1
            else self.words(ARTICLE_WORD, 1, 14)
        )
        headline = self.some((0.85, lambda: f"<{self.h1}>{title}</{self.h1}>"))
        if self.choose.random() < 0.25:
            headline = self.marked(headline, "header", ".entry-header", ".post-title")
        headline += self.some((0.15, self.links))
        builders = (
            [self.paragraph] * 10
            + [self.listing]
            + [self.section, self.inset] * (4 if self.is_fully_marked else 1)
        )
        body = self.paragraph() + "".join(
            build() for build in self.choose.choices(builders, k=self.count(1, 9) - 1)
        )
        if self.choose.random() < 0.15:
            body = self.marked(body, ".entry-content", ".text")
        prefix, content = (
            (headline, body) if self.choose.random() < 0.15 else ("", headline + body)
        )
        return prefix + self.marked(content, self.article_mark)

    def bare_text(self) -> str:
        return self.words(ARTICLE_WORD, 1, 50)

    def paragraph(self) -> str:
        min_words, max_words = self.choose.choice(
            [(1, 20), (15, 120), (15, 120), (30, 300)]
        )
        link = self.some(
            (
                0.3,
                lambda: f"{self.words(ARTICLE_WORD, 1, 9)} {self.link(ARTICLE_WORD)} ",
            )
        )
        advert = self.some(
            (
                0.02 * self.marked_share,
                lambda: f'<ins class="ad">{self.words(FRAME_WORD, 1, 30)}</ins>',
            )
        )
        return f"<{self.p}>{self.words(ARTICLE_WORD, min_words, max_words)} {link * self.count(1, 6)}{advert}</{self.p}>"

    def section(self) -> str:
        heading = self.some((0.8, lambda: self.text(self.h2, ARTICLE_WORD, 1, 8)))
        paragraphs = self.several(2, lambda: self.text(self.p, ARTICLE_WORD, 20, 200))
        return self.marked(
            heading + paragraphs,
            "section",
            "#discussion",
            "#related-work",
            ".discussion",
        )

    def listing(self) -> str:
        items = self.several(4, lambda: self.text("li", ARTICLE_WORD, 1, 25))
        rows = self.several(
            2, lambda: f"<tr>{self.text('td', ARTICLE_WORD, 1, 4) * 2}</tr>"
        )
        blockquote = f"<blockquote>{self.paragraph()}</blockquote>"
        return self.choose.choice(
            [f"<ul>{items}</ul>", f"<table>{rows}</table>", blockquote]
        )

    def inset(self) -> str:
        """Generate in-article boilerplate. Types identifiable only by markup appear only on fully marked-up pages."""
        if not self.is_fully_marked:
            return self.link_list()
        return self.choose.choice(
            [
                self.advert,
                self.appeal,
                self.link_list,
                self.sidebar,
                self.form,
                self.replies,
            ]
        )()

    def appeal(self) -> str:
        return self.marked(
            self.choose.choice([self.words(FRAME_WORD, 2, 25), self.line()]),
            ".share",
            ".social",
        )

    def masthead(self) -> str:
        tag = self.choose.choice([self.h1, "div"])
        is_linked = self.choose.random() > 0.2 + self.marked_share / 2
        site_name = f"<{tag}>{self.link(FRAME_WORD) if is_linked else self.words(FRAME_WORD, 1, 4)}</{tag}>"
        return self.marked(site_name + self.some((0.4, self.line)), "header", "#header")

    def menu(self) -> str:
        return self.marked(self.links(), "nav", "#menu", ".breadcrumbs")

    def notice(self) -> str:
        text = self.text(
            self.choose.choice([self.p, "div"]), FRAME_WORD, 8, 70
        ) + self.some((0.6, self.links))
        return self.marked(text, ".cookie", ".banner", "#cookies", ".notice")

    def advert(self) -> str:
        text = self.words(FRAME_WORD, 1, 60 if self.is_fully_marked else 16)
        return self.marked(
            self.choose.choice([text, text, f"<{self.p}>{text}</{self.p}>"]),
            ".ad",
            ".sponsored",
        )

    def link_list(self) -> str:
        return self.marked(
            self.some((0.5, self.label)) + self.links(), ".related", ".share", "nav"
        )

    def teasers(self) -> str:
        def build_teaser() -> str:
            return self.marked(
                f"<{self.h2}>{self.link(FRAME_WORD)}</{self.h2}>{self.line()}",
                "article",
                ".item",
            )

        return (
            self.marked(self.several(3, build_teaser), ".related", ".recommended")
            if self.marked_share in (0, 1)
            else ""
        )

    def comments(self) -> str:
        id_selector = "#discussion" if self.article_mark == "article" else "#comments"
        return self.marked(self.thread(), ".comments", id_selector)

    def replies(self) -> str:
        return self.marked(self.thread(), ".replies")

    def thread(self) -> str:
        return self.some((0.7, self.label)) + self.several(4, self.comment)

    def comment(self) -> str:
        author = self.choose.choice(
            [
                "",
                self.text("div", FRAME_WORD, 1, 6),
                f"<div>{self.link(FRAME_WORD)}</div>",
            ]
        )
        text = author + self.text(
            self.p, FRAME_WORD, 3, 400 if self.is_fully_marked else 50
        )
        omit_wrapper = self.is_fully_marked and self.choose.random() < 0.5
        return text if omit_wrapper else self.marked(text, ".comment", ".item")

    def form(self) -> str:
        return self.marked(
            self.line() + self.text("button", FRAME_WORD, 1, 3), "form", ".newsletter"
        )

    def sidebar(self) -> str:
        about = self.text(self.p, FRAME_WORD, 5, 150 if self.is_fully_marked else 30)
        return self.marked(
            self.some((0.6, self.label), (0.6, lambda: about), (0.7, self.links)),
            "aside",
            ".sidebar",
        )

    def footer(self) -> str:
        plain_text = self.words(FRAME_WORD, 3, 30)
        variants = [
            plain_text,
            plain_text,
            self.line(),
            self.links() + self.line(),
            self.line() + self.links(),
        ]
        return self.marked(
            self.choose.choice(variants), "footer", ".footer", ".copyright"
        )

    def label(self) -> str:
        return self.text(self.h2, FRAME_WORD, 1, 4)

    def line(self) -> str:
        return self.text(self.p, FRAME_WORD, 3, 25)

    def links(self) -> str:
        links = [self.link(FRAME_WORD) for _ in range(self.count(1, 3))]
        return self.choose.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"]
        )

    def link(self, word: str) -> str:
        return f'<a href="/">{self.words(word, 1, 6)}</a>'

    def text(self, tag: str, word: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self.words(word, min_words, max_words)}</{tag}>"

    def words(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join([word] * self.count(min_words, max_words))

    def count(self, min_count: int, max_count: int) -> int:
        return round(min_count * (max_count / min_count) ** self.choose.random())

    def several(self, max_count: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self.count(1, max_count)))

    def some(self, *components: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            build()
            for probability, build in components
            if self.choose.random() < probability
        )

    def marked(self, content: str, *selectors: str) -> str:
        """Wrap the content in a plain ``div`` or an element matching one selector (``tag``, ``.class`` or ``#id``)."""
        selector = (
            self.choose.choice(selectors)
            if self.choose.random() < self.marked_share
            else "div"
        )
        if attribute := {".": "class", "#": "id"}.get(selector[0]):
            return f'<div {attribute}="{selector[1:]}">{content}</div>'
        return f"<{selector}>{content}</{selector}>"
