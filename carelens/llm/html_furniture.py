"""Detect boilerplate (menus, notices, etc.) and main content in a web page from its markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from carelens.llm.html_blocks import HEADING_TAGS, Element, Page

# Tags, ARIA roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment "
    "commentlist comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply respond share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LETTERS_RE = re.compile(r"[a-z]+")
_MAX_BYLINE_LENGTH = 60


def find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, including their descendants.

    Markers on wrappers are ignored. A wrapper contains most of the text and either an `h1` or `main`
    element or, on a page without content landmarks, every paragraph. Comment threads are detected
    by their structure and need no marker.
    """
    text_offsets = [
        *accumulate(
            (sum(len(run) for run, _ in block.runs) for block in page.blocks), initial=0
        )
    ]
    paragraphs = [element for element in page.elements if element.tag == "p"]
    content_ancestors: set[Element] = set()
    for element in reversed(page.elements):
        if element.tag in ("h1", "main") or element in content_ancestors:
            content_ancestors.update((element, element.parent))
    has_landmark = any(map(is_landmark, page.elements))

    def is_wrapper(element: Element) -> bool:
        has_all_paragraphs = (
            bool(paragraphs)
            and element.first
            <= paragraphs[0].first
            < paragraphs[-1].first
            < element.end
        )
        has_most_text = (
            2 * (text_offsets[element.end] - text_offsets[element.first])
            > text_offsets[-1]
        )
        return has_most_text and (
            element in content_ancestors or (has_all_paragraphs and not has_landmark)
        )

    boilerplate = set(_find_comment_threads(page, text_offsets))
    article_elements = set()
    paragraph_parents = {paragraph.parent for paragraph in paragraphs} - {
        page.elements[0]
    }
    for element in page.elements[1:]:
        parent = element.parent
        if parent in article_elements or is_landmark(element):
            article_elements.add(element)
        contains_title = element in content_ancestors and (
            element in article_elements or parent in paragraph_parents
        )
        is_article_header = contains_title or parent.tag == "article"
        if parent in boilerplate or (
            _has_boilerplate_marker(element, is_article_header)
            and not is_wrapper(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_comment_threads(page: Page, text_offsets: list[int]) -> Iterator[Element]:
    """Yield containers that hold only a heading and user comments with the same tag and class.

    A container must follow the headline and article text, and come last in its parent.
    """
    headline = next((element for element in page.elements if element.tag == "h1"), None)
    comment_groups = defaultdict(list)
    for element in page.elements:
        if headline and _is_user_comment(page, element):
            comment_groups[
                element.parent, element.tag, element.attributes.get("class")
            ].append(element)
    for (container, *_), comments in comment_groups.items():
        first, end = comments[0].first, comments[-1].end
        if (
            len(comments) < 2
            or sum(comment.end - comment.first for comment in comments) < end - first
        ):
            continue
        while (
            container.parent
            and container.parent.first >= first - 1
            and container.parent.end == end
        ):
            container = container.parent
        if (
            container.tag in ("div", "section")
            and container.first == first - 1
            and container.parent.end == end
        ):
            follows_text = (
                text_offsets[container.first] - text_offsets[headline.end]
                > _MAX_BYLINE_LENGTH
            )
            if follows_text and page.blocks[
                container.first
            ].element.tag in HEADING_TAGS - {"h1"}:
                yield container


def _is_user_comment(page: Page, element: Element) -> bool:
    """Check for a short byline (not a heading or paragraph) followed by a block with different markup."""
    if element.tag not in ("article", "div", "li") or element.end - element.first < 2:
        return False
    (byline, runs), (body, _) = page.blocks[element.first : element.first + 2]
    return (
        byline.tag in ("article", "div", "footer", "header", "li")
        and body.tag in ("div", "p")
        and (byline.tag, byline.attributes) != (body.tag, body.attributes)
        and sum(len(run.strip()) for run, _ in runs) <= _MAX_BYLINE_LENGTH
    )


def _has_boilerplate_marker(element: Element, is_article_header: bool) -> bool:
    """Return whether the tag or attributes indicate boilerplate. Page headers count; article headers do not."""
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not is_article_header
    ):
        return True
    if not attributes:
        return False
    # Ignore heading ids, which are usually generated from the heading text.
    names = f"{attributes.get('class', '')} {'' if element.tag in HEADING_TAGS else attributes.get('id', '')}"
    words = _LETTERS_RE.findall(_STATE_CLASS_RE.sub("", names))
    return bool(
        not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        or (
            "header" in words
            and not is_article_header
            and _ARTICLE_KEYWORDS.isdisjoint(words)
        )
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def is_landmark(element: Element) -> bool:
    """Return whether the element's tag or ARIA role is `article` or `main`."""
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )
