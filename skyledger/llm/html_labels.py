"""Generate weakly labelled training pages from an unlabelled crawl.

Labels come from two sources. Pages with exactly one `<article>` are labelled from their markup.
Paragraphs from any page are also inserted into synthetic layouts, at known positions among menus,
notices and comments. This exposes the model to layouts that the marked-up pages do not cover.
"""

from collections.abc import Iterable, Iterator
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import values
from skyledger.llm.html_blocks import (
    BOILERPLATE_MARKS,
    HINT_WORDS,
    Block,
    extract_leaf_blocks,
)

MAX_SAMPLE_PAGES = 500
NUM_LAYOUTS = 1500

# Limits on the number and length of paragraphs in a synthetic article.
MAX_PARAGRAPHS = 12
MAX_PARAGRAPH_CHARACTERS = 1000

_BOILERPLATE_HINTS = [hint for hint in HINT_WORDS if hint != "content"]
_NON_ARTICLE_SELECTORS = BOILERPLATE_MARKS - {"header", ".header"}

# The semantic HTML tag for each kind of boilerplate that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form",
}


def build_weakly_labelled_pages(
    pages: DataFrame, max_pages: int = MAX_SAMPLE_PAGES, num_layouts: int = NUM_LAYOUTS
) -> DataFrame:
    """Build (`html`, `main_text`) rows from at most `max_pages` distinct pages sampled by hash.

    The result has the pages labelled from their markup, plus about `num_layouts` synthetic pages.
    """
    hashed_pages = pages.filter("html != ''").selectExpr(
        "binary(html) AS html", "xxhash64(html) AS draw"
    )
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )
    num_pages, max_hash = sampled_hashes.agg(F.count("*"), F.max("draw")).first()
    layouts_per_page = -(-num_layouts // max(num_pages, 1))

    def generate_labelled_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for raw_html, page_hash in zip(
                values(batch["html"]), values(batch["draw"]), strict=True
            ):
                for html, main_blocks in _generate_examples(
                    raw_html.decode(errors="replace"),
                    layouts_per_page,
                    Random(page_hash),
                ):
                    yield pa.record_batch(
                        {"html": [html], "main_text": ["\n\n".join(main_blocks)]}
                    )

    num_partitions = min(
        pages.sparkSession.sparkContext.defaultParallelism, max(num_pages, 1)
    )
    sample = (
        hashed_pages.filter(F.col("draw") <= F.lit(max_hash))
        .distinct()
        .repartition(num_partitions)
    )
    return sample.mapInArrow(generate_labelled_batches, "html string, main_text string")


def _generate_examples(
    html: str, num_layouts: int, rng: Random
) -> Iterator[tuple[str, list[str]]]:
    blocks = extract_leaf_blocks(html)
    article_texts = [block.text for block in blocks if _is_marked_as_article(block)]
    if article_texts and html.lower().count("<article") == 1:
        yield html, article_texts
    paragraphs = article_texts or [
        block.text for block in blocks if block.link_share < 0.5
    ]
    for _ in range(num_layouts if paragraphs else 0):
        layout = _SyntheticLayout(paragraphs, rng)
        yield layout.page(), layout.main


def _is_marked_as_article(block: Block) -> bool:
    marks = block.element.within
    is_header_metadata = block.element.tag != "h1" and marks & {"header", ".header"}
    return (
        "article" in marks
        and not marks & _NON_ARTICLE_SELECTORS
        and not is_header_metadata
    )


class _SyntheticLayout:
    """Generate one random page and record the text of its article blocks in `main`."""

    def __init__(self, paragraphs: list[str], rng: Random):
        self.main: list[str] = []
        self._random = rng
        sample = rng.sample(
            paragraphs, min(len(paragraphs), rng.randint(1, MAX_PARAGRAPHS))
        )
        self._prose = [
            paragraph[-MAX_PARAGRAPH_CHARACTERS:].strip() for paragraph in sample
        ]
        self._words = " ".join(self._prose).split()
        self._semantic = self._chance(0.5)

    def page(self) -> str:
        before = self._some("header", "menu", "notice", "advert", "form", "sidebar")
        article = self._article()
        middle = self._some("menu", "advert", share=0.15) + article
        if article.startswith("<article") and "<h1>" in article and self._chance(0.4):
            middle += self._unnamed_prose()
        middle += self._some("comments", "sidebar", "form", share=0.3)
        if self._chance(0.5):
            middle = self._wrapped("content", middle, "main")
        after = self._some(
            "sidebar", "comments", "advert", "notice", "footer", share=0.5
        )
        if self._chance(0.3):
            after += f"&copy; {self._filler(1, 8)}"
        table_template = "<table><tr><td>{}<td>{}<tr><td>{}</table>"
        (template,) = self._random.choices(
            ["{}{}{}", "<div>{}{}{}</div>", table_template], [5, 4, 1]
        )
        return f"<html><body>{template.format(before, middle, after)}</body></html>"

    def _article(self) -> str:
        title = self._kept("h1", self._phrase(2, 10)) if self._chance(0.85) else ""
        if title and self._chance(0.15):
            title = f"<header>{title}<p>{self._filler(2, 6)}</p></header>"
        tag = "p" if self._chance(0.85) else "div"
        parts = []
        for paragraph in self._prose:
            parts.append(self._kept(tag, paragraph))
            if self._chance(0.25):
                parts.append(self._article_detail())
            if self._chance(0.12):
                parts.append(
                    self._furniture(self._random.choice(_BOILERPLATE_HINTS), named=True)
                )
        body = "".join(parts)
        if self._chance(0.3):
            body = self._wrapped("content", body, "section")
        if self._chance(0.2):
            body += self._furniture(
                self._random.choice(["comments", "footer"]), named=True
            )
        return self._wrapped("content", title + body, "article")

    def _article_detail(self) -> str:
        template, tag, max_items = self._random.choice(
            [
                *(("{}", tag, 1) for tag in ("h2", "h3", "h4", "blockquote", "pre")),
                ("<blockquote>{}</blockquote>", "p", 2),
                ("<figure>{}</figure>", "figcaption", 1),
                ("<ul>{}</ul>", "li", 4),
                ("<ol>{}</ol>", "li", 4),
                ("<dl>{}</dl>", "dd", 3),
                ("<table><tr>{}</tr></table>", "td", 4),
            ]
        )
        count = self._random.randint(1, max_items)
        max_words = self._random.choice([3, 14])
        return template.format(
            "".join(self._kept(tag, self._phrase(1, max_words)) for _ in range(count))
        )

    def _unnamed_prose(self) -> str:
        """Generate teasers or replies identifiable only by their position outside the article."""
        tag = self._random.choice(["div", "article"])
        template = self._random.choice(["{}", f"<{tag}>{{}}</{tag}>"])
        count = self._random.randint(1, 5)
        items = (template.format(f"<p>{self._filler(4, 90)}</p>") for _ in range(count))
        heading = f"<h3>{self._filler(1, 4)}</h3>" if self._chance(0.5) else ""
        return f"<section>{heading}{''.join(items)}</section>"

    def _kept(self, tag: str, text: str) -> str:
        if self._chance(0.02):
            text += " © a picture credit"
        self.main.append(text)
        first_word, space, rest = escape(text).partition(" ")
        if self._chance(0.15):
            first_word = f'<a href="/">{first_word}</a>'
        return f"<{tag}>{first_word}{space}{rest}</{tag}>"

    def _some(self, *kinds: str, share: float = 0.4) -> str:
        return "".join(self._furniture(kind) for kind in kinds if self._chance(share))

    def _furniture(self, kind: str, named: bool = False) -> str:
        count = self._random.randint(1, 5)
        links = [f'<a href="/">{self._filler(1, 4)}</a>' for _ in range(count + 1)]
        links_html = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )
        level = self._random.choice(
            [1, 1, 2] if kind == "header" and not named else [2, 3, 4]
        )
        heading = (
            f"<h{level}>{self._filler(1, 4)}</h{level}>" if self._chance(0.4) else ""
        )
        if kind == "menu":
            inner_html = links_html
        elif kind == "comments":
            tag = self._random.choice(["div", "li", "article"])
            template = self._random.choice(["{}", f"<{tag}>{{}}</{tag}>"])
            inner_html = heading + "".join(
                template.format(f"<p>{self._filler(4, 90)}</p>") for _ in range(count)
            )
        else:
            text = self._filler(3, 80 if self._chance(0.3) else 15)
            text = f"&copy; {text}" if kind == "footer" and self._chance(0.6) else text
            text = f"<p>{text}</p>" if self._chance(0.6) else text
            inner_html = heading + text + (links_html if self._chance(0.4) else "")
        if self._chance(0.04):
            return f"<div hidden>{inner_html}</div>"
        return self._wrapped(
            kind, inner_html, _SEMANTIC_TAGS.get(kind), named or kind == "comments"
        )

    def _wrapped(
        self, kind: str, inner_html: str, semantic_tag: str | None, named: bool = False
    ) -> str:
        """Wrap HTML in an element with a semantic tag, a hint class, both, or sometimes neither."""
        use_semantic_tag = semantic_tag and self._semantic and self._chance(0.85)
        tag = (
            semantic_tag
            if use_semantic_tag
            else self._random.choice(["div", "div", "section"])
        )
        class_name = self._random.choice(HINT_WORDS[kind].split())
        has_class = (
            self._chance(0.3) if use_semantic_tag else named or self._chance(0.75)
        )
        return f'<{tag} class="{class_name if has_class else ""}">{inner_html}</{tag}>'

    def _phrase(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + ("." if len(words) > 4 and self._chance(0.7) else "")

    def _filler(self, min_words: int, max_words: int) -> str:
        # The prefix stops boilerplate from matching an article block with the same words.
        return f"·{escape(self._phrase(min_words, max_words))}"

    def _chance(self, share: float) -> bool:
        return self._random.random() < share
