"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density, the fraction of its text inside links. The top-scoring
container is selected, along with any siblings that continue its content.
"""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from stayflow.llm.columns import sanitize_text
from stayflow.llm.html_furniture import (
    CONTENT_WORDS,
    find_boilerplate,
    is_advert,
    extract_name_words,
)
from stayflow.llm.html_tree import HEADINGS, Element, Page, parse_page

_ROOT_TAGS = frozenset({"body", "html"})
_CONTAINER_TAGS = frozenset(
    {"article", "body", "center", "div", "form", "html", "main", "section", "td"}
)

# Weights for propagating a paragraph's score to its enclosing containers, innermost first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 5
_MIN_SIBLING_CHARS = 80
_ARTICLE_BONUS = 3
_CONTENT_BONUS = 1.5


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and its length ``n_chars`` by applying ``extract_main_text`` to the full ``html``, with no shuffle.

    Null, empty and boilerplate-only pages produce an empty string. All rows and other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html) for html in html_batch.to_pylist()], pa.string()
        )

    extracted = pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(sanitize_text("html"))
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace collapsed to single spaces."""
    page = parse_page(html)
    paragraphs = _extract_paragraphs(page, find_boilerplate(page))
    if not paragraphs:
        return ""
    scores = _ElementScores(page, paragraphs)
    candidates = scores.with_siblings(scores.best())
    selected = {
        element
        for element in candidates
        if element.tag == "article" or not scores.is_link_list(element)
    }
    for element in page.elements:
        if element.parent in selected and not scores.is_link_list(element):
            selected.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.block in selected
    )


@dataclass(slots=True)
class _Paragraph:
    text: str
    block: Element
    link_chars: int
    n_links: int

    @property
    def points(self) -> float:
        n_commas = sum(map(self.text.count, ",，、،"))
        n_chars = len(self.text)
        base_score = min(n_chars / _FULL_PARAGRAPH_CHARS, 1) * (1 + n_commas) + min(
            n_chars // 100, 3
        )
        return base_score * max(1 - self.link_chars / n_chars, 0)


class _ElementScores:
    """Text length, link statistics and content scores aggregated over each element's subtree."""

    def __init__(self, page: Page, paragraphs: list[_Paragraph]) -> None:
        self._elements = page.elements
        self._chars = Counter()
        self._link_chars = Counter()
        self._links = Counter()
        self._subheading_chars = Counter()
        self._points = Counter()
        self._own_points = Counter()
        nearest_container = {None: None}
        self._article = {None: None}
        for element in page.elements:
            nearest_container[element] = (
                element
                if element.tag in _CONTAINER_TAGS
                else nearest_container[element.parent]
            )
            self._article[element] = (
                element if element.tag == "article" else self._article[element.parent]
            )

        self._blocks = {paragraph.block for paragraph in paragraphs}
        title_containers = (
            nearest_container[block] for block in self._blocks if block.tag == "h1"
        )
        self._titled = {
            element for element in title_containers if element.tag not in _ROOT_TAGS
        }
        for paragraph in paragraphs:
            self._chars[paragraph.block] += len(paragraph.text)
            self._link_chars[paragraph.block] += paragraph.link_chars
            self._links[paragraph.block] += paragraph.n_links
            if paragraph.block.tag in HEADINGS[1:]:
                self._subheading_chars[paragraph.block] += (
                    len(paragraph.text) - paragraph.link_chars
                )
            ancestor = nearest_container[paragraph.block]
            score = paragraph.points
            self._own_points[ancestor] += score
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor:
                    self._points[ancestor] += weight * score
                    ancestor = nearest_container[ancestor.parent]
        for element in reversed(page.elements):
            if element in self._chars:
                for totals in (
                    self._chars,
                    self._link_chars,
                    self._links,
                    self._subheading_chars,
                ):
                    totals[element.parent] += totals[element]

    def best(self) -> Element:
        """Return the top-scoring container, expanded to its enclosing article or to ancestors with no other text."""
        best = max(self._points, key=self._score)
        if self._article[best]:
            return self._article[best]
        while (
            best.parent
            and self._chars[best.parent] == self._chars[best]
            and best.tag != "main"
        ):
            best = best.parent
        return best

    def with_siblings(self, best: Element) -> list[Element]:
        """Return ``best`` and the siblings that continue its content."""
        siblings = (
            element
            for element in self._elements
            if element.parent is best.parent and self._chars[element]
        )
        return [
            sibling
            for sibling in siblings
            if sibling is best or self._continues(best, sibling)
        ]

    def is_link_list(self, element: Element) -> bool:
        """Return whether an element is an unmarked menu: several links and little other text, ignoring subheadings."""
        non_subheading_chars = self._chars[element] - self._subheading_chars[element]
        return (
            self._links[element] >= 3
            and self._link_chars[element] > 0.8 * non_subheading_chars
        )

    def _continues(self, best: Element, sibling: Element) -> bool:
        if self._link_density(sibling) > 0.5:
            return False
        same_tag_and_class = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        has_high_score = self._own_points[sibling] >= max(
            _SIBLING_SCORE_RATIO * self._points[best], _MIN_SIBLING_SCORE
        )
        is_wrapped = best.parent.tag not in _ROOT_TAGS
        is_long = self._chars[sibling] >= _MIN_SIBLING_CHARS
        if sibling.tag == "h1" or (is_wrapped and sibling in self._titled):
            return best not in self._titled
        if best.tag in ("article", "main"):
            return same_tag_and_class and has_high_score
        if sibling.tag not in _CONTAINER_TAGS:
            return sibling.tag in HEADINGS or (
                (is_wrapped or is_long) and self._link_density(sibling) < 0.25
            )
        if has_high_score or (
            same_tag_and_class and (best.tag == "section" or "class" in best.attributes)
        ):
            return True
        # Merge classless <div>s only if they share a wrapper and their text is structured like the top candidate's.
        is_similar = sibling in self._blocks if best in self._blocks else is_long
        return (
            best.tag == "div"
            and same_tag_and_class
            and is_wrapped
            and is_similar
            and sibling in self._own_points
        )

    def _link_density(self, element: Element) -> float:
        return min(self._link_chars[element] / self._chars[element], 1)

    def _score(self, element: Element) -> float:
        # Paragraphs in the same container as a title get double weight.
        base_score = self._points[element] + (
            self._own_points[element] if element in self._titled else 0
        )
        score = base_score * (1 - self._link_density(element))
        if self._article[element]:
            return score * _ARTICLE_BONUS
        return score * (
            _CONTENT_BONUS
            if element.tag == "main" or extract_name_words(element) & CONTENT_WORDS
            else 1
        )


def _extract_paragraphs(page: Page, boilerplate: set[Element]) -> list[_Paragraph]:
    paragraphs = []
    for runs in page.blocks:
        content_runs = [
            (text, element) for text, element in runs if element not in boilerplate
        ]
        text = " ".join("".join(run for run, _ in content_runs).split())
        if text and not is_advert(text, content_runs):
            link_lengths = [
                length
                for run, element in content_runs
                if element.in_link and (length := len(run.strip()))
            ]
            paragraphs.append(
                _Paragraph(
                    text, content_runs[0][1].block, sum(link_lengths), len(link_lengths)
                )
            )
    return paragraphs
