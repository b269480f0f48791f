"""Detect HTML boilerplate to exclude regardless of content score: menus, notices, adverts, forms and comments."""

import re
from collections import Counter
from collections.abc import Container, Sequence
from itertools import dropwhile

from stayflow.llm.html_tree import HEADINGS, Element, Page, TextRun

ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "main", "text"}

# Boilerplate is identified by tag, by role, or by a word in the class, id or itemprop attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# These kinds of boilerplate can contain the main heading without being a page-level wrapper.
_HEADER_WORDS = frozenset(
    {"banner", "header", "masthead", "menu", "nav", "navbar", "navigation"}
)
# These words also appear on layout wrappers around an article, e.g. "content-sidebar-wrap".
_LAYOUT_WORDS = frozenset({"aside", "side", "sidebar", "widget"})
_TABLE_HEAD_TAGS = frozenset({"th", "thead", "tr"})

# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Advert labels and comment section headings in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    "advertisement|sponsored|anzeige|publicité|publicidad", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


def find_boilerplate(page: Page) -> set[Element]:
    """Return boilerplate elements and their descendants, excluding the title in an article's own header."""
    boilerplate = _find_boilerplate_for_layout(page, layout=())
    if not _has_article_outside_boilerplate(page, boilerplate):
        boilerplate = _find_boilerplate_for_layout(page, _find_main_content_path(page))
    return boilerplate


def is_advert(text: str, runs: Sequence[TextRun]) -> bool:
    """Return whether a block contains only an advert label or sponsored links."""
    if runs[0][1].block.tag == "div" and _ADVERT_LABEL.fullmatch(text):
        return True
    return all(
        "sponsored" in element.attributes.get("rel", "")
        for run, element in runs
        if not run.isspace()
    )


def extract_name_words(element: Element, is_chapter: bool = False) -> set[str]:
    """Tokenize an element's class, id and itemprop. Heading and chapter ids only repeat the title and are skipped."""
    if not element.attributes:
        return set()
    attributes = (
        ("class", "itemprop")
        if is_chapter or element.tag in HEADINGS
        else ("class", "itemprop", "id")
    )
    names = " ".join(element.attributes.get(attribute, "") for attribute in attributes)
    return _words(_DESCRIPTIVE_CLASS.sub("", names))


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _find_boilerplate_for_layout(
    page: Page, layout: Container[Element]
) -> set[Element]:
    """Find boilerplate, exempting elements in ``layout`` from the form and ``_LAYOUT_WORDS`` rules."""
    main_path = _find_first_tag_path(page, "main") | _find_first_tag_path(page, "body")
    title_path = _find_first_tag_path(page, "h1")
    comments = _find_comment_sections(page)
    chapters = _find_chapters(page)
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    in_code = set()

    def is_named_as_boilerplate(element: Element) -> bool:
        # In code listings and article tables, names like "comment" and "header" refer to content.
        if element.parent in in_code or (
            element.tag in _TABLE_HEAD_TAGS and element.parent in in_article
        ):
            return False
        # A form or an element with a boilerplate class may wrap the whole page. Detect this by checking whether it
        # contains the main content or the title.
        if element in main_path:
            return False
        words = extract_name_words(element, element in chapters) & _BOILERPLATE_WORDS
        if element in title_path:
            return bool(words & _HEADER_WORDS)
        if element in comments:
            return True
        return (
            bool(words - _LAYOUT_WORDS)
            if element in layout
            else element.tag == "form" or bool(words)
        )

    for element in page.elements:
        if element.tag in ("code", "pre") or element.parent in in_code:
            in_code.add(element)
        if element.parent in in_article_header and element.tag == "h1":
            continue
        if (
            element.parent in boilerplate
            or _is_marked_as_boilerplate(element)
            or is_named_as_boilerplate(element)
        ):
            boilerplate.add(element)
            names = {element.tag, *extract_name_words(element)}
            belongs_to_article = element.parent in in_article or bool(
                names & ARTICLE_WORDS
            )
            if (
                belongs_to_article and "header" in names
            ) or element.parent in in_article_header:
                in_article_header.add(element)
        elif element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
    return boilerplate


def _find_chapters(page: Page) -> set[Element]:
    """Find sections whose id is a slug of their heading, e.g. "social-history".

    Boilerplate can follow the same pattern, so at least one such section under the same parent must have an id with
    no boilerplate words.
    """
    title_words = {}
    for runs in page.blocks:
        heading = runs[0][1].block
        if heading.tag in HEADINGS and heading.parent.tag == "section":
            words = _words(heading.parent.attributes.get("id", ""))
            if words - _BOILERPLATE_WORDS and words == _words(
                "".join(text for text, _ in runs)
            ):
                title_words[heading.parent] = words
    parents = {
        section.parent
        for section, words in title_words.items()
        if not words & _BOILERPLATE_WORDS
    }
    return {section for section in title_words if section.parent in parents}


def _find_comment_sections(page: Page) -> set[Element]:
    """Find comment section subheadings and their following siblings.

    A matching subheading is ignored if it precedes the first paragraph (it is just a comment count) or is followed by
    a sibling heading of the same level (it is a chapter of the article).
    """
    blocks = dropwhile(
        lambda pair: pair[0].tag != "p",
        ((runs[0][1].block, runs) for runs in _get_blocks_from_title(page)),
    )
    subheadings = ((block, runs) for block, runs in blocks if block.tag in HEADINGS[1:])
    last_by_level = {
        (heading.parent, heading.tag): (heading, runs) for heading, runs in subheadings
    }
    comments = {
        heading
        for heading, runs in last_by_level.values()
        if _COMMENTS_HEADING.fullmatch(
            " ".join("".join(text for text, _ in runs).split())
        )
    }
    parents = set()
    for element in page.elements:
        if element in comments or element.parent in parents:
            comments.add(element)
            parents.add(element.parent)
    return comments


def _get_blocks_from_title(page: Page) -> list[list[TextRun]]:
    """Return the blocks starting at the last ``h1``, or all blocks if there is none."""
    title_indices = (
        i for i, runs in enumerate(page.blocks) if runs[0][1].block.tag == "h1"
    )
    return page.blocks[max(title_indices, default=0) :]


def _has_article_outside_boilerplate(page: Page, boilerplate: set[Element]) -> bool:
    """Return whether an article or its title is outside the boilerplate. A linked title is treated as the site name."""
    titles = (
        element
        for runs in page.blocks
        for text, element in runs
        if element.block.tag == "h1" and text.strip()
    )
    return any(
        _is_named_as_article(element)
        for element in page.elements
        if element not in boilerplate
    ) or any(not title.in_link and title not in boilerplate for title in titles)


def _find_main_content_path(page: Page) -> set[Element]:
    """Return the innermost article-like element containing most of the page's body text, plus its ancestors."""
    definite_boilerplate = _find_boilerplate_for_layout(page, layout=set(page.elements))
    char_counts = Counter()
    for runs in page.blocks:
        for text, element in runs:
            if element not in definite_boilerplate and not element.in_link:
                char_counts[element] += len(text)
    total_chars = char_counts.total()
    for element in reversed(page.elements):
        if 2 * char_counts[element] > total_chars and _is_named_as_article(element):
            return _get_self_and_ancestors(element)
        char_counts[element.parent] += char_counts[element]
    return set()


def _find_first_tag_path(page: Page, tag: str) -> set[Element]:
    """Return the first ``tag`` element outside explicitly marked boilerplate, plus its ancestors."""
    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or _is_marked_as_boilerplate(element):
            boilerplate.add(element)
        elif element.tag == tag:
            return _get_self_and_ancestors(element)
    return set()


def _get_self_and_ancestors(element: Element) -> set[Element]:
    path = set()
    while element:
        path.add(element)
        element = element.parent
    return path


def _is_named_as_article(element: Element) -> bool:
    words = extract_name_words(element)
    return element.tag in ("article", "main") or (
        bool(words & CONTENT_WORDS) and not words & _BOILERPLATE_WORDS
    )


def _is_marked_as_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return True
    attributes = element.attributes
    return bool(attributes) and (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
