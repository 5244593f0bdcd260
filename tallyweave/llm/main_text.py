"""Main text extraction from web pages, based on line-block text density.

With the markup stripped, a page is a list of lines, with blank lines inserted wherever its layout changes. Text
lengths are summed over a sliding window of lines. The sum rises where body text begins and drops to zero where it
ends, and the dense range with the most text is selected as the article. If no `article` element encloses that range,
sibling sections under the same headline are included too.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.html_lines import Element, Line, extract_content_lines
from tallyweave.llm.texts import map_texts

# Length multiplier, applied once for text inside an `article` element and again for text under the page's headline.
_EMPHASIS_WEIGHT = 4
_ROOT_TAGS = ("", "html", "body")


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    carry: Sequence[str] = ("page_id", "url"),
    window: int = 3,
    min_chars: int = 80,
) -> DataFrame:
    """Extract each page's article, returning the `carry` columns and `text`.

    The text has one line per block, with whitespace collapsed and character references decoded. `min_chars` is the
    number of characters in `window` lines that indicates body text. If a page never reaches it, the page's highest
    window sum is used instead.

    Each row is processed independently and in full, regardless of its id. Null and boilerplate-only pages produce an
    empty string, and ties between ranges go to the first. Empty input returns no rows. Input columns that are not in
    `carry`, or are named `text`, are dropped.
    """
    if window < 1:
        raise ValueError("the window must hold at least one line")

    def extract(chunk: pa.Array) -> list[list[str]]:
        return [
            [extract_page_text(page, window, min_chars) for page in chunk.to_pylist()]
        ]

    return map_texts(pages, html_col, carry, "text string", extract)


def extract_page_text(page: str, window: int = 3, min_chars: int = 80) -> str:
    """Extract the article text from a single HTML page."""
    lines = list(_pad_flow_breaks(extract_content_lines(page), window))
    if not lines:
        return ""
    lengths = _lengths(lines)
    dense_ranges = list(_find_dense_ranges(lengths, window, min_chars))
    start, stop = max(dense_ranges, key=lambda bounds: sum(lengths[slice(*bounds)]))
    # A figure or an inset can interrupt an article, so extend the range to all text in the main container. Skip
    # groups with a link in another container, as those are teasers or adverts.
    peak = max(range(start, stop), key=lengths.__getitem__)
    main_container = lines[peak].block.container
    main_indices = [
        i
        for i, line in enumerate(lines)
        if line and line.block.container is main_container
    ]
    selected = set(range(start, stop))
    if main_container.tag not in _ROOT_TAGS:
        for _, run in groupby(
            range(main_indices[0], main_indices[-1] + 1), lambda i: lines[i] is None
        ):
            group = [i for i in run if lines[i]]
            if not any(
                lines[i].has_link and lines[i].block.container is not main_container
                for i in group
            ):
                selected.update(group)
    if not lines[peak].block.article:
        selected.update(_merge_article_sections(lines, dense_ranges, peak, min_chars))
    return "\n".join(lines[i].text for i in sorted(selected) if lines[i])


def _merge_article_sections(
    lines: list[Line | None],
    dense_ranges: list[tuple[int, int]],
    peak: int,
    min_chars: int,
) -> list[int]:
    """Return the line indices of a multi-section article, from its headline to the last section with body text."""
    ancestor = lines[peak].block.container
    while ancestor.parent and (
        not ancestor.holds_headline
        or ancestor.tag == "section"
        and ancestor.parent.tag not in _ROOT_TAGS
    ):
        ancestor = ancestor.parent
    section_by_line = dict(_parts(lines, ancestor))
    main_section = section_by_line[peak]
    headlines = [
        i for i in section_by_line if lines[i].block.tag == "h1" and i <= peak
    ][-1:]
    has_headline = ancestor.tag not in _ROOT_TAGS and any(
        section_by_line[i] is ancestor for i in headlines
    )

    def is_article_line(index: int, section: Element) -> bool:
        is_matching_sibling = (
            section.tag == main_section.tag and section.parent is main_section.parent
        )
        if has_headline and index > headlines[0]:
            return (
                is_matching_sibling or section is ancestor or section.tag == "section"
            )
        return index in headlines or (is_matching_sibling and section.tag == "section")

    def is_teaser(group: list[int]) -> bool:
        body_indices = [
            i
            for i in group
            if not lines[i].has_link or section_by_line[i].tag == "section"
        ]
        return (
            len(body_indices) < len(group)
            and sum(len(lines[i].text) for i in body_indices) < min_chars
        )

    article_indices = {
        i for i, section in section_by_line.items() if is_article_line(i, section)
    }
    groups = [
        [i for i in range(*bounds) if i in article_indices] for bounds in dense_ranges
    ]
    article_indices.difference_update(*filter(is_teaser, groups))
    extra_indices = [
        i
        for group in groups
        if peak not in group
        for i in group
        if i in article_indices
    ]
    endpoints = [peak, *headlines, *extra_indices]
    return (
        [i for i in range(min(endpoints), max(endpoints) + 1) if i in article_indices]
        if extra_indices
        else []
    )


def _parts(
    lines: list[Line | None], ancestor: Element
) -> Iterator[tuple[int, Element]]:
    """Yield (line index, section) for each line inside `ancestor` and outside any `article`.

    The section is the line's outermost `section` element below `ancestor`, falling back to its outermost enclosing
    element below `ancestor`, then to `ancestor` itself.
    """
    section_cache = {None: None, ancestor: ancestor}
    for i, line in enumerate(lines):
        path = []
        element = line.block.container if line and not line.block.article else None
        while element not in section_cache:
            path.append(element)
            element = element.parent
        section = section_cache[element]
        for element in reversed(path):
            if section is ancestor or (
                section and section.tag != "section" and element.tag == "section"
            ):
                section = element
            section_cache[element] = section
        if section:
            yield i, section


def _pad_flow_breaks(lines: list[Line], window: int) -> Iterator[Line | None]:
    """Yield the lines, inserting `window` blank lines (`None`) between neighbours in different text flows."""
    line_counts = Counter(line.block.container for line in lines)
    for i, line in enumerate(lines):
        if i and not _is_same_flow(lines[i - 1].block, line.block, line_counts):
            yield from [None] * window
        yield line


def _is_same_flow(
    prev_block: Element, curr_block: Element, line_counts: Counter
) -> bool:
    """Return whether two consecutive blocks belong to the same text flow.

    A flow continues within an article or container, from a headline into the rest of its container, and across a
    series of similar containers.
    """
    if prev_block.article or curr_block.article:
        return prev_block.article is curr_block.article
    prev = prev_block.container
    curr = curr_block.container
    if prev is curr or (
        prev_block.tag == "h1"
        and curr.opened_at < prev.opened_at + prev.characters
        and prev.tag != "body"
    ):
        return True
    return prev.look == curr.look and (
        prev.is_named
        or prev.tag == "section"
        or line_counts[prev] == line_counts[curr] == 1
    )


def _lengths(lines: list[Line | None]) -> list[int]:
    lengths, under_headline = [], False
    for line in lines:
        lengths.append(
            len(line.text)
            * _EMPHASIS_WEIGHT ** (under_headline + bool(line.block.article))
            if line
            else 0
        )
        under_headline = line is not None and (under_headline or line.block.tag == "h1")
    return lengths


def _find_dense_ranges(
    lengths: list[int], window: int, min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) line ranges in which the window sum stays positive and reaches the density threshold."""
    prefix_sums = [0, *accumulate([*lengths, *[0] * window])]
    window_sums = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))
    ]
    threshold = min(min_chars, max(window_sums))
    for has_text, run in groupby(range(len(window_sums)), lambda i: window_sums[i] > 0):
        indices = list(run)
        if has_text and any(window_sums[i] >= threshold for i in indices):
            yield indices[0], indices[-1] + 1
