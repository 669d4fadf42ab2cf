"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Each line's ratio is smoothed with
its neighbours', and k-means clustering (k=2) gives the threshold for classifying a line as content. The content
lines determine a region of the page, which is kept in full to preserve its headings and short paragraphs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.frames import Arrays, compute_columns, utf8_col
from tallyworks.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_page,
)

SMOOTHING_SIGMA = 1.0
KERNEL_RADIUS = 3
# A region must contain more than this fraction of the content lines' text.
MIN_REGION_SHARE = 2 / 3
# Decay factor applied to content for each step up the headline's ancestors needed to reach it.
HEADLINE_PROXIMITY_FACTOR = 0.25
# A headline outside the region is included if it precedes the region by at most this many lines.
MAX_HEADLINE_DISTANCE = 3
MAX_LINK_DENSITY = 0.6
MAX_BYLINE_LENGTH = 60


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's article `text`, one block per line, and its length `n_chars` in code points.

    Character references are decoded and whitespace within a block is collapsed to one space. The text is empty
    for null pages and pages without an article. Malformed markup is parsed on a best-effort basis.
    """

    def extract_batch(documents: pa.Array) -> Arrays:
        texts = [extract_article_text(html or "") for html in documents.to_pylist()]
        return texts, list(map(len, texts))

    return pages.withColumns(
        compute_columns(
            extract_batch, "text string, n_chars long", utf8_col(html_column)
        )
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    lines, elements = parse_page(html)
    is_boilerplate = _detect_boilerplate(lines, elements)
    is_prose = [
        not is_boilerplate[line.element]
        and (line.link_share <= MAX_LINK_DENSITY or elements[line.element].tag == "h1")
        for line in lines
    ]
    prose_lengths = (
        np.array([len(line.text) * (1 - line.link_share) for line in lines]) * is_prose
    )
    if not prose_lengths.any():
        return ""
    ratios = gaussian_smooth(
        prose_lengths / np.maximum([line.tags for line in lines], 1)
    )
    # Cluster on a square-root scale so that one very long paragraph does not dominate the threshold.
    is_content = np.sqrt(ratios) >= compute_cluster_threshold(
        np.sqrt(ratios[prose_lengths > 0])
    )
    headlines = [
        i
        for i, line in enumerate(lines)
        if is_prose[i] and elements[line.element].tag == "h1"
    ]
    # If there are several headlines, pick the one followed by the most content.
    headline = (
        headlines[np.add.reduceat(prose_lengths * is_content, headlines).argmax()]
        if headlines
        else None
    )
    in_region = _select_content_region(
        lines,
        elements,
        _weight_by_headline_proximity(
            lines, elements, prose_lengths * is_content, headline
        ),
    )
    selected_indices = [
        i for i, line in enumerate(lines) if is_prose[i] and in_region[line.element]
    ]
    if (
        headline is not None
        and 0 < selected_indices[0] - headline <= MAX_HEADLINE_DISTANCE
    ):
        selected_indices.insert(0, headline)
    return "\n".join(lines[i].text for i in selected_indices)


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Average each value with its neighbours using a Gaussian kernel."""
    kernel = np.exp(
        -0.5 * (np.arange(-KERNEL_RADIUS, KERNEL_RADIUS + 1) / SMOOTHING_SIGMA) ** 2
    )
    return (np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel))[
        KERNEL_RADIUS:-KERNEL_RADIUS
    ]


def compute_cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster from k-means (k=2), with the lower centroid fixed at 0.

    Fixing the centroid allows a page that contains only content to form a single cluster.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(
        1, len(descending) + 1
    )
    return descending[explained_sum_squares.argmax()]


def _subtree_sums(
    lines: list[Line], elements: list[Element], values: list[float]
) -> list[float]:
    """Sum the per-line values over each element's subtree."""
    sums = [0.0] * len(elements)
    for line, value in zip(lines, values):
        sums[line.element] += value
    for element in elements[:0:-1]:
        sums[element.parent] += sums[element.number]
    return sums


def _detect_boilerplate(lines: list[Line], elements: list[Element]) -> list[bool]:
    """Flag elements whose markup or structure identifies them as boilerplate.

    Their text is excluded from the ratios. A class name or form tag does not flag an element that wraps both the
    headline and most of the page. Headings inside an article's own header are preserved.
    """
    text_lengths = _subtree_sums(
        lines, elements, [len(line.text) * (1 - line.link_share) for line in lines]
    )
    headline_counts = _subtree_sums(
        lines, elements, [elements[line.element].tag == "h1" for line in lines]
    )
    comment_threads = _find_comment_threads(
        lines, elements, text_lengths, headline_counts
    )
    in_boilerplate, in_article, in_title_block = (
        [False] * len(elements) for _ in range(3)
    )
    for element in elements[1:]:
        index, parent = element.number, element.parent
        wraps_page = (
            headline_counts[index] > 0 and text_lengths[index] > text_lengths[0] / 2
        )
        is_flagged = (
            element.is_furniture
            or (element.is_suspect and not wraps_page)
            or index in comment_threads
        )
        is_article_header = in_article[parent] and (
            element.tag == "header" or "header" in element.classes
        )
        in_boilerplate[index] = in_boilerplate[parent] or (
            is_flagged and not is_article_header
        )
        in_title_block[index] = element.tag not in HEADING_TAGS and (
            in_title_block[parent] or (is_flagged and is_article_header)
        )
        in_article[index] = in_article[parent] or element.tag in ("article", "main")
    return [
        is_boilerplate or is_title_metadata
        for is_boilerplate, is_title_metadata in zip(in_boilerplate, in_title_block)
    ]


def _find_comment_threads(
    lines: list[Line],
    elements: list[Element],
    text_lengths: list[float],
    headline_counts: list[float],
) -> set[int]:
    """Find containers after the article's start that consist of similar posts, each with a short byline and a body.

    A byline must differ in markup from the next line and must not be a heading, which excludes article sections.
    """
    first_line = [len(lines)] * len(elements)
    last_line = [-1] * len(elements)
    for i, line in enumerate(lines):
        first_line[line.element], last_line[line.element] = (
            min(first_line[line.element], i),
            i,
        )
    post_counts, post_lengths = Counter(), Counter()
    for element in elements[:0:-1]:
        index, parent = element.number, element.parent
        first_line[parent], last_line[parent] = min(
            first_line[parent], first_line[index]
        ), max(last_line[parent], last_line[index])
        if (
            element.tag in ("div", "li", "article")
            and first_line[index] < last_line[index]
        ):
            byline, body = (
                elements[line.element]
                for line in lines[first_line[index] : first_line[index] + 2]
            )
            has_byline_markup = byline.tag not in HEADING_TAGS and (
                byline.tag,
                byline.classes,
            ) != (body.tag, body.classes)
            if (
                has_byline_markup
                and len(lines[first_line[index]].text) <= MAX_BYLINE_LENGTH
            ):
                post_counts[parent, element.tag] += 1
                post_lengths[parent, element.tag] += text_lengths[index]
    article_start = next(
        (i for i, line in enumerate(lines) if len(line.text) > 2 * MAX_BYLINE_LENGTH),
        len(lines),
    )
    return {
        parent
        for (parent, tag), count in post_counts.items()
        if count > 1
        and post_lengths[parent, tag] > MIN_REGION_SHARE * text_lengths[parent]
        if first_line[parent] > article_start and not headline_counts[parent]
    }


def _weight_by_headline_proximity(
    lines: list[Line],
    elements: list[Element],
    content_lengths: np.ndarray,
    headline: int | None,
) -> np.ndarray:
    """Weight each line's content length by its proximity to the headline in the element tree."""
    if headline is None:
        return content_lengths
    ancestors, current = {0}, lines[headline].element
    while current:
        ancestors.add(current)
        current = elements[current].parent
    common_ancestors = [0] * len(elements)
    for element in elements:
        common_ancestors[element.number] = (
            element.number
            if element.number in ancestors
            else common_ancestors[element.parent]
        )
    line_ancestors = np.array([common_ancestors[line.element] for line in lines])
    content_ancestors = np.unique(line_ancestors[content_lengths > 0])
    return content_lengths * HEADLINE_PROXIMITY_FACTOR ** (
        len(content_ancestors)
        - np.searchsorted(content_ancestors, line_ancestors, "right")
    )


def _select_content_region(
    lines: list[Line], elements: list[Element], content_scores: np.ndarray
) -> list[bool]:
    """Flag the elements that belong to the main content region.

    The region is the highest-scoring article element with over a quarter of the total score, falling back to the
    innermost container with most of it. Siblings with matching markup are treated as parts of the same text.
    """
    subtree_scores = _subtree_sums(lines, elements, content_scores.tolist())
    candidates = [
        element
        for element in elements
        if subtree_scores[element.number] > MIN_REGION_SHARE * subtree_scores[0]
    ]
    articles = [
        element
        for element in elements
        if element.tag == "article"
        and subtree_scores[element.number] > subtree_scores[0] / 4
    ]
    if articles:
        region_root = max(articles, key=lambda element: subtree_scores[element.number])
    else:
        region_root = [
            element for element in candidates if element.tag in CONTAINER_TAGS
        ][-1]
    in_region = [False] * len(elements)
    for element in elements:
        is_matching_sibling = (element.parent, element.tag, element.classes) == (
            region_root.parent,
            region_root.tag,
            region_root.classes,
        )
        is_selected = element is region_root or (
            is_matching_sibling
            and (subtree_scores[element.number] > 0 or element.tag == "section")
        )
        in_region[element.number] = is_selected or in_region[element.parent]
    return in_region
