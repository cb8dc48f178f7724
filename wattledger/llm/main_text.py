"""Main text extraction from web pages, based on line-block text density.

With the markup stripped, an article is a dense region of long lines, while boilerplate is short and sparse.
Line lengths are summed over a sliding window. A sum that reaches a threshold indicates article content, which
continues until the sum drops to zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from wattledger.llm.batches import add_computed_columns, text_or_empty
from wattledger.llm.markup import FULL_GAP, SECTION_BOUNDARY, Line, extract_text_lines

_PAGE_END = ("", 0, SECTION_BOUNDARY)
_MENU_LINES = 3
_OUTSIDE_ARTICLE_WEIGHT = 0.05


def extract_main_text(
    pages: DataFrame,
    window_lines: int = FULL_GAP,
    surge_share: float = 0.3,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. A region is dense if a window of
    ``window_lines`` lines has at least ``surge_share`` times the text of the page's densest window. This relative
    threshold works for both short and long articles. Tied regions are all kept, as is the prose between two regions
    with the same parent container. Adjacent paragraphs that each have their own container form a single region.

    Pages are never truncated. Null, empty and menu-only pages produce an empty string. All rows are preserved,
    including duplicates and nulls, so empty input gives empty output. An existing ``text`` column is
    overwritten.
    """
    if window_lines < 1 or not 0 < surge_share <= 1:
        raise ValueError(
            "window_lines must be positive and surge_share above 0 and at most 1."
        )
    return add_computed_columns(
        pages,
        text_or_empty(html_column),
        lambda batch: [
            (extract_page_text(page, window_lines, surge_share),)
            for page in batch.to_pylist()
        ],
        "text string",
    )


def extract_page_text(
    page: str, window_lines: int = FULL_GAP, surge_share: float = 0.3
) -> str:
    """Extract the main text from a single HTML page."""
    texts, lengths, shared_depths = zip(
        *_iter_weighted_lines(_collapse_wrapper_gaps(extract_text_lines(page))),
        _PAGE_END,
    )
    regions = _add_intervening_prose(
        find_dense_regions(lengths, window_lines, surge_share), lengths, shared_depths
    )
    return "\n\n".join(
        text for start, end in regions for text in texts[start:end] if text
    )


def find_dense_regions(
    lengths: Sequence[float], window_lines: int, surge_share: float
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) line range of each run of nonzero window sums that reaches the density threshold."""
    window_sums = [sum(lengths[i : i + window_lines]) for i in range(len(lengths) + 1)]
    threshold = surge_share * max(window_sums)
    start, reached_threshold = None, False
    for i, window_sum in enumerate(window_sums):
        if window_sum == 0:
            if reached_threshold:
                yield start, i
            start, reached_threshold = None, False
        elif lengths[i]:
            start = i if start is None else start
            reached_threshold = reached_threshold or window_sum >= threshold


def _add_intervening_prose(
    regions: Iterator[tuple[int, int]],
    lengths: Sequence[float],
    shared_depths: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Yield the regions, plus any prose lines between consecutive regions with the same parent container."""
    previous = None
    for start, end in regions:
        if previous:
            parent_depth = min(shared_depths[previous[1] : start + 1])
            if parent_depth != SECTION_BOUNDARY and parent_depth == max(
                shared_depths[i] for i in (*previous, start, end)
            ):
                yield from ((i, i + 1) for i in range(previous[1], start) if lengths[i])
        previous = start, end
        yield previous


def _collapse_wrapper_gaps(lines: Sequence[Line]) -> list[Line]:
    """Remove gaps between adjacent paragraphs that are separated only by their individual wrapper elements."""
    shared_depths = [*(line.shared_boxes for line in lines), SECTION_BOUNDARY]
    collapsed = list(lines[:1])
    for i, (previous, line) in enumerate(zip(lines, lines[1:]), 1):
        are_wrapped = line.gap and shared_depths[i] >= max(
            shared_depths[i - 1], shared_depths[i + 1], 0
        )
        are_paragraphs = not (
            previous.is_link or previous.fills_box or line.is_link or line.fills_box
        )
        collapsed.append(
            line._replace(gap=0) if are_wrapped and are_paragraphs else line
        )
    return collapsed


def _iter_weighted_lines(lines: Sequence[Line]) -> Iterator[tuple[str, float, int]]:
    """Yield (text, weighted length, container depth shared with the previous line), expanding gaps to blank lines.

    Runs of links are dropped as menus, and links in their own container as buttons. Other links have weight only
    inside an ``<article>``. If the page has article text, text outside the article is down-weighted.
    """
    weight_outside = (
        _OUTSIDE_ARTICLE_WEIGHT
        if any(line.in_article and not line.is_link for line in lines)
        else 1
    )
    for (is_link, in_article), group in groupby(
        lines, lambda line: (line.is_link, line.in_article)
    ):
        group_lines = list(group)
        weight = 1 if in_article else 0 if is_link else weight_outside
        is_menu = is_link and len(group_lines) >= _MENU_LINES
        for line in group_lines:
            yield from [("", 0, line.shared_boxes)] * line.gap
            if not is_menu and not (is_link and line.fills_box):
                yield line.text, weight * len(line.text), line.shared_boxes
            elif is_menu and not in_article:
                yield "", 0, line.shared_boxes
