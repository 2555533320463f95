"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Main content has a high text-to-tag ratio and boilerplate has a low one. The ratio is computed per line and
smoothed with a Gaussian kernel, and two-means clustering finds the threshold between dense and sparse lines.
On every page, the dense lines determine which regions are kept. Article elements and headlines only weight
and expand those regions.
"""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm.html_furniture import boilerplate_mask, is_link_list
from fareline.llm.html_lines import (
    HEADING_TAGS,
    TEXT_BLOCK_TAGS,
    Block,
    Line,
    Page,
    parse_page,
)
from fareline.llm.tasks import map_texts, sanitize_text

# Maximum distance, in lines, from a headline to its body text.
MAX_HEADLINE_DISTANCE = 4


def with_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text", sigma: float = 1.0
) -> DataFrame:
    """Add each page's main text as ``text_col``, replacing any existing column of that name. Does not shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Blocks are joined with a single space. ``sigma`` is the width of the smoothing kernel, in lines.

    All rows are preserved, including duplicates. The text is empty if the page is null, empty or has no main content.
    Pages are never truncated, and malformed HTML is parsed on a best-effort basis. If regions have the same
    amount of text, the first is selected. Empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, sigma) for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        text_col,
        map_texts(pages.sparkSession, extract_batch, "string", sanitize_text(html_col)),
    )


def extract_main_text(html: str, sigma: float = 1.0) -> str:
    """Extract the main text from a single page."""
    page = parse_page(html)
    if not page.lines:
        return ""
    is_boilerplate = boilerplate_mask(page)
    # Use a log scale so that one very long paragraph cannot push normal ones into the sparse cluster.
    density = (
        np.log1p([text_to_tag_ratio(line) for line in page.lines]) * ~is_boilerplate
    )
    if not density.any():
        return ""
    smoothed = gaussian_smooth(density, sigma)
    is_dense = (np.minimum(smoothed, density) >= two_means_threshold(smoothed)) | (
        density == density.max()
    )
    content_indices = _select_content_lines(
        page, is_dense & ~is_boilerplate, is_boilerplate
    )
    return " ".join(
        page.lines[idx].text
        for idx in content_indices
        if not is_link_list(page.lines[idx])
    )


def text_to_tag_ratio(line: Line) -> float:
    """Return the number of characters per tag, excluding link text."""
    return (len(line.text) - line.link_chars) / max(line.tags, 1)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, renormalizing the weights at the edges."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def two_means_threshold(values: np.ndarray) -> float:
    """Split values into two clusters with minimal within-cluster variance and return the upper cluster's minimum."""
    sorted_values = np.sort(values)
    count = len(values)
    if count == 1:
        return sorted_values[0]
    lower_size = np.arange(1, count)
    cum_sum = np.cumsum(sorted_values)
    mean_diff = (cum_sum[-1] - cum_sum[:-1]) / (count - lower_size) - cum_sum[
        :-1
    ] / lower_size
    return sorted_values[
        1 + np.argmax(lower_size * (count - lower_size) * mean_diff**2)
    ]


def _select_content_lines(
    page: Page, is_dense: np.ndarray, is_boilerplate: np.ndarray
) -> list[int]:
    """Expand the main region's dense lines to the whole article, so that headings and short paragraphs are kept."""
    headlines = [
        idx
        for idx, line in enumerate(page.lines)
        if line.block.tag == "h1" and not is_boilerplate[idx]
    ]
    seeds = _find_main_region(page, is_dense, headlines)
    selected = _expand_region(page, seeds, is_dense, is_boilerplate, headlines)
    if article := _find_enclosing_article(page, headlines) or _find_enclosing_article(
        page, seeds[:1]
    ):
        selected.update(range(article.start, article.end))
        if body := _find_body_below(page, article, is_dense, is_boilerplate):
            selected |= _expand_region(page, body, is_dense, is_boilerplate, headlines)
    return sorted(idx for idx in selected if not is_boilerplate[idx])


def _expand_region(
    page: Page,
    seeds: list[int],
    is_dense: np.ndarray,
    is_boilerplate: np.ndarray,
    headlines: list[int],
) -> set[int]:
    """Expand a region's dense lines to include the lines between them, continuation lines and the headline."""
    first, last, seed_line = seeds[0], seeds[-1], page.lines[seeds[0]]
    container = _find_enclosing_article(page, seeds[:1]) or page.blocks[0]

    def should_include(idx: int) -> bool:
        """Return whether a line continues the text. Lines outside the initial article element must also be dense."""
        return (
            is_dense[idx] or container.start <= idx < container.end
        ) and _is_continuation(page.lines[idx], is_dense[idx], seed_line)

    for idx in np.flatnonzero(~is_boilerplate[:first])[::-1]:
        if first in headlines or not should_include(idx):
            break
        first = idx
    for idx in last + np.flatnonzero(~is_boilerplate[last:]):
        if not should_include(idx):
            break
        last = last if page.lines[idx].block.tag in HEADING_TAGS else idx
    last_headline = [
        idx for idx in headlines if first - MAX_HEADLINE_DISTANCE <= idx <= last
    ][-1:]
    return {*last_headline, *range(first, last + 1)}


def _find_body_below(
    page: Page, article: Block, is_dense: np.ndarray, is_boilerplate: np.ndarray
) -> list[int]:
    """Return the dense line indices of the body region when the article element contains only the introduction.

    The region must start just below the element and either have more dense text or be marked as content.
    """
    lengths = (
        np.array([len(line.text) - line.link_chars for line in page.lines]) * is_dense
    )
    following = article.end + np.flatnonzero(~is_boilerplate[article.end :])
    for region in dict.fromkeys(
        page.lines[idx].region for idx in following[:MAX_HEADLINE_DISTANCE]
    ):
        body = [
            idx
            for idx in following[is_dense[following]]
            if page.lines[idx].region is region
        ]
        is_content = region.role == "content" and not region.encloses(article)
        if body and (is_content or lengths[body].sum() > lengths[article.lines].sum()):
            return body
    return []


def _find_enclosing_article(page: Page, line_indices: list[int]) -> Block | None:
    """Return the longest article element containing any of ``line_indices``, which must be sorted."""
    lengths = np.array([len(line.text) for line in page.lines])
    articles = [block for block in page.blocks if block.role == "article"]
    enclosing = [
        block
        for block in articles
        if bisect_left(line_indices, block.start) < bisect_left(line_indices, block.end)
    ]
    return max(enclosing, key=lambda block: lengths[block.lines].sum(), default=None)


def _find_main_region(
    page: Page, is_dense: np.ndarray, headlines: list[int]
) -> list[int]:
    """Return the dense line indices of the region with the most dense text, weighted by content roles and headlines."""
    weights = np.array([len(line.text) - line.link_chars for line in page.lines], float)
    has_content_role = np.zeros(len(weights), bool)
    for block in page.blocks:
        if block.role:
            has_content_role[block.lines] = True
    dense_indices = np.flatnonzero(is_dense)
    region_scores = Counter[Block]()
    for idx in dense_indices:
        region_scores[page.lines[idx].region] += weights[idx] * (
            4 if has_content_role[idx] else 1
        )
    for headline in headlines[-1:]:
        for idx in dense_indices[
            (dense_indices > headline)
            & (dense_indices <= headline + MAX_HEADLINE_DISTANCE)
        ][:1]:
            region_scores[page.lines[idx].region] *= 4
    ((region, _),) = region_scores.most_common(1)
    return [idx for idx in dense_indices if page.lines[idx].region is region]


def _is_continuation(line: Line, is_dense: bool, seed_line: Line) -> bool:
    """Return whether an adjacent line continues the article, based on its DOM position relative to ``seed_line``."""
    region = line.region
    is_text = line.block.tag in TEXT_BLOCK_TAGS
    if is_link_list(line):
        return False
    if region is seed_line.region:
        return is_text or is_dense or region.parent is not None
    if region.kind == seed_line.region.kind:
        is_article_section = (
            region.has_class or region.tag == "section" or bool(region.parent.role)
        )
        return is_text == (seed_line.block.tag in TEXT_BLOCK_TAGS) and (
            is_dense or is_article_section
        )
    if seed_line.region.encloses(region):
        return seed_line.region.parent is not None and (
            is_text or is_dense or region.tag == "td"
        )
    return (
        is_text
        and region.encloses(seed_line.region)
        and (region.parent is not None or line.block.tag in HEADING_TAGS)
    )
