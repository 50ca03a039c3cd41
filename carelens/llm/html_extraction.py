"""Extract the main text of web pages using tag-path ratios, based on CEPR (Wu, Li, Hu and Wu, CIKM 2013).

Article paragraphs share a tag path from the root and are dense in text and punctuation, unlike menus
and notices. Both features are summed per path, converted to ratios, smoothed towards nearby paths and
combined into one score. Paths scoring below a fraction of the highest score are dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from math import sqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.columns import column, columns_except, map_texts
from carelens.llm.html_blocks import HEADING_TAGS, Element, Page
from carelens.llm.html_furniture import find_boilerplate, is_landmark
from carelens.operators.sizes import ensure_parallelism

_PUNCTUATION = ".,;:!?。、，！？،।"
_LANDMARK_WEIGHT = 4.0
_DECAY_PER_LEVEL = 0.35
_SMOOTHING_LEVELS = 12
_MAX_LINK_DENSITY = 0.7
_MAX_HEADLINE_DISTANCE = 4


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Replace the HTML column with a `text` column containing the main content blocks, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed. Null and
    boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis. Pages
    are processed independently, so duplicate rows are preserved and large inputs are not shuffled. Other
    columns are kept, except that an existing `text` column is replaced.

    Args:
        threshold: Minimum score for a path to count as content, as a fraction of the highest path score.
    """
    text = map_texts(
        column(html_column), partial(_extract_text_batch, threshold), "string"
    ).alias("text")
    return ensure_parallelism(pages).select(
        *map(column, columns_except(pages, [html_column, "text"])), text
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    texts, paths = _collect_path_stats(page)
    scores = _score_paths(paths)
    cutoff = threshold * max(scores, default=0)
    content_blocks = {
        block
        for path, score in zip(paths, scores)
        if score and score >= cutoff
        for block in path.blocks
    }
    if content_blocks:
        content_blocks.update(_find_fallback_title(page, paths, content_blocks))
    return "\n".join(texts[block] for block in sorted(content_blocks))


def _extract_text_batch(threshold: float, pages: pa.Array) -> pa.Array:
    decoded_pages = (
        (page or b"").decode("utf-8-sig", errors="replace")
        for page in pages.to_pylist()
    )
    return pa.array(
        [extract_page_text(html, threshold) for html in decoded_pages], pa.string()
    )


class _ElementContext(NamedTuple):
    """An element's position in the document tree.

    Attributes:
        path: The id of its tag path.
        container: Its nearest ancestor that contains more blocks than it does.
        article: The nearest enclosing article element or, if there is none, the enclosing parent of a headline.
    """

    path: int
    container: Element
    article: Element | None
    in_landmark: bool


@dataclass(slots=True)
class _TagPathStats:
    """Aggregated text statistics and locations for the blocks that share a tag path."""

    tag: str
    in_landmark: bool
    blocks: list[int] = field(default_factory=list)
    elements: set[Element] = field(default_factory=set)
    containers: set[Element] = field(default_factory=set)
    articles: set[Element] = field(default_factory=set)
    length: int = 0
    linked: int = 0
    marks: int = 0


def _collect_path_stats(page: Page) -> tuple[dict[int, str], list[_TagPathStats]]:
    """Return the text of each non-boilerplate block and the statistics for each tag path."""
    contexts = _build_element_contexts(page)
    texts = {}
    paths = {}
    for block_index, (element, runs) in enumerate(page.blocks):
        runs = [run for run in runs if run[1] in contexts]
        if element in contexts and (
            text := " ".join("".join(run for run, _ in runs).split())
        ):
            texts[block_index], context = text, contexts[element]
            path = paths.get(context.path) or paths.setdefault(
                context.path, _TagPathStats(element.tag, context.in_landmark)
            )
            path.blocks.append(block_index)
            path.elements.add(element)
            path.containers.add(context.container)
            path.articles.update([context.article] if context.article else [])
            path.length += len(text)
            path.linked += min(
                len(text),
                sum(
                    len(run.strip()) for run, run_element in runs if run_element.in_link
                ),
            )
            path.marks += sum(map(text.count, _PUNCTUATION))
    return texts, list(paths.values())


def _build_element_contexts(page: Page) -> dict[Element, _ElementContext]:
    """Map each non-boilerplate element to its context."""
    (root, *elements), boilerplate, path_ids = page.elements, find_boilerplate(page), {}
    elements = [element for element in elements if element not in boilerplate]
    headline_parents = set(_find_headline_parents(elements))
    contexts = {root: _ElementContext(-1, root, None, False)}
    for element in elements:
        parent = element.parent
        parent_context = contexts[element.parent]
        path_key = (
            parent_context.path,
            element.tag,
            _element_path_label(element, in_article=parent_context.article is not None),
        )
        spans_parent = (parent.first, parent.end) == (element.first, element.end)
        within_article = (
            parent_context.article is not None
            and parent_context.article.tag == "article"
        )
        contexts[element] = _ElementContext(
            path_ids.setdefault(path_key, len(path_ids)),
            parent_context.container if spans_parent else parent,
            (
                element
                if element.tag == "article"
                or (element in headline_parents and not within_article)
                else parent_context.article
            ),
            parent_context.in_landmark or is_landmark(element),
        )
    return contexts


def _find_headline_parents(elements: list[Element]) -> Iterator[Element]:
    for element in elements:
        if element.tag == "h1":
            yield (
                element.parent.parent
                if element.parent.tag in ("header", "hgroup")
                else element.parent
            )


def _element_path_label(element: Element, in_article: bool) -> str | int:
    """Return the label that distinguishes same-tag elements in a path: the class, or else the id without trailing digits.

    All paragraphs share one label. Outside an article, unnamed multi-block containers each get a distinct label.
    """
    if element.tag == "p":
        return ""
    name = element.attributes.get("class") or element.attributes.get("id", "").rstrip(
        "0123456789"
    )
    is_region = (
        element.tag in ("article", "div", "td")
        and element.end - element.first > 1
        and not in_article
    )
    return name or (element.first if is_region else "")


def _find_fallback_title(
    page: Page, paths: list[_TagPathStats], content_blocks: set[int]
) -> list[int]:
    """Return at most one block to use as the title when the content has no headline.

    Prefer an `h1` shortly before the content, then a lower-level heading in that range whose parent contains the content.
    """
    content_start = min(content_blocks)
    headings = {
        block: page.blocks[block].element
        for path in paths
        if path.tag in HEADING_TAGS
        for block in path.blocks
    }
    headlines = {block for block, heading in headings.items() if heading.tag == "h1"}
    nearby = [
        block
        for block in range(content_start - _MAX_HEADLINE_DISTANCE, content_start)
        if block in headings
    ]
    enclosing = [
        block for block in nearby if headings[block].parent.end > content_start
    ]
    return (
        ([block for block in nearby if block in headlines] or enclosing)[-1:]
        if content_blocks.isdisjoint(headlines)
        else []
    )


def _flag_paths_near_headline(paths: list[_TagPathStats]) -> list[bool]:
    """Flag paths that share a parent or article with a headline, or whose container directly follows a standalone one."""
    scopes = [
        {element.parent or element for element in path.elements} | path.articles
        for path in paths
    ]
    headline_containers = set().union(
        *(scope for path, scope in zip(paths, scopes) if path.tag == "h1")
    )
    body_containers = set().union(
        *(scope for path, scope in zip(paths, scopes) if path.tag not in HEADING_TAGS)
    )
    following_blocks = {
        container.end for container in headline_containers - body_containers
    }
    headline_containers |= {
        container
        for container in body_containers
        if container.first in following_blocks
    }
    return [not headline_containers.isdisjoint(scope) for scope in scopes]


def _score_paths(paths: list[_TagPathStats]) -> list[float]:
    """Score each path as the geometric mean of its smoothed text and punctuation ratios. Link lists score 0.

    Paths are weighted higher inside a landmark such as an article element, and higher again near a headline.
    """
    text_ratios, punct_ratios = [], []
    for path, near_headline in zip(paths, _flag_paths_near_headline(paths)):
        num_signals = path.in_landmark + near_headline
        weight = (
            _LANDMARK_WEIGHT**num_signals
            * (1 - path.linked / path.length)
            / len(path.containers)
        )
        text_ratios.append(weight * path.length)
        punct_ratios.append(weight * (path.marks + len(path.blocks)))
    return [
        (
            sqrt(text_ratio * punct_ratio)
            if path.tag in HEADING_TAGS
            or path.linked <= _MAX_LINK_DENSITY * path.length
            else 0.0
        )
        for path, text_ratio, punct_ratio in zip(
            paths,
            _smooth_ratios(paths, text_ratios),
            _smooth_ratios(paths, punct_ratios),
        )
    ]


def _smooth_ratios(paths: list[_TagPathStats], ratios: list[float]) -> list[float]:
    """Raise each ratio towards the maximum in its ancestor containers, so that headings and lists are retained.

    The smoothing weight decays with each `div` between a block and the container, since divs separate content.
    """
    max_ratios: defaultdict[Element, float] = defaultdict(float)
    for path, ratio in zip(paths, ratios):
        # A single block is not representative of any container above its direct parent.
        containers = (
            path.containers
            if len(path.blocks) > 1
            else {element.parent for element in path.elements}
        )
        for container in containers | path.articles:
            max_ratios[container] = max(max_ratios[container], ratio)
    smoothed = []
    for path, ratio in zip(paths, ratios):
        level, weight, smoothed_ratio = path.elements, 1.0, ratio
        for _ in range(_SMOOTHING_LEVELS):
            weight *= _DECAY_PER_LEVEL if next(iter(level)).tag == "div" else 1
            if not (level := {element.parent for element in level if element.parent}):
                break
            smoothed_ratio = max(
                smoothed_ratio,
                ratio
                + weight
                * (max(max_ratios.get(element, 0) for element in level) - ratio),
            )
        smoothed.append(smoothed_ratio)
    return smoothed
