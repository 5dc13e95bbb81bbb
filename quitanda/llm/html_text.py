"""Extract the main text of web pages by their text-to-tag ratios.

Articles are long runs of text with few tags; the surrounding boilerplate is short and markup-heavy. Each line's
ratio is smoothed with its neighbours', and 2-means clustering of the ratios gives a per-page threshold
(Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios", 2010). The lines above it determine the content
region, which is kept whole, so that headings and short paragraphs are not lost.

Comments and legal notices can be as dense as an article, so links and text that the markup identifies as boilerplate
do not count as text. Pages are processed independently: the job is a single scan with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from quitanda.llm.arrays import sizes_to_offsets
from quitanda.llm.html_lines import (
    HEADING_TAGS,
    PAGE_LEVEL_TAGS,
    Element,
    Line,
    parse_lines,
)

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0
# The text that follows the headline is preferred to a text elsewhere that is up to this many times as long.
HEADLINE_PREFERENCE = 5


def extract_main_text(pages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Return ``pages`` with the main ``text`` extracted from each row's ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space. Null or empty
    HTML and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis.
    Duplicate rows are preserved. Other columns pass through, nulls included, except that the two new ones replace
    any of the same name. Empty input yields an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", smoothing) for html in html_batch),
            pa.string(),
        )

    extracted = pages.withColumn("text", arrow_udf(extract_batch, "string")("html"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the main text of a single page."""
    lines, blocks = parse_lines(html)
    boilerplate = _find_boilerplate(lines, blocks)
    char_counts = np.array(
        [
            0 if line.block in boilerplate else len(line.text) - line.link_chars
            for line in lines
        ]
    )
    if not char_counts.any():
        return ""
    # Use a log scale so that one very long paragraph does not form its own cluster.
    ratios = gaussian_smooth(
        np.log1p(char_counts / np.maximum([line.tags for line in lines], 1)), smoothing
    )
    threshold = min(two_means_threshold(ratios), ratios[char_counts > 0].max())
    region = _select_content_region(
        lines, blocks, boilerplate, np.where(ratios >= threshold, char_counts, 0)
    )
    return " ".join(
        line.text
        for line in region
        if line.block not in boilerplate and not _is_link_line(line)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 2-means split of the values plus an extra zero.

    The zero represents the page margin. It keeps the lower cluster non-empty on a page with no boilerplate.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_sizes = np.arange(1, len(sorted_values))
    centred_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(centred_sums**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _is_link_line(line: Line) -> bool:
    """Check whether a line is mostly links, like a teaser or menu entry. Headings and paragraphs count as prose."""
    return (
        2 * line.link_chars > len(line.text)
        and line.block.tag != "p"
        and line.block.tag not in HEADING_TAGS
    )


def _find_boilerplate(lines: list[Line], blocks: list[Element]) -> set[Element]:
    """Return the blocks in menus, adverts, comments and similar boilerplate.

    An element with a headline and most of the page's text is treated as the article wrapper, even if it is marked as
    boilerplate. A heading in an article's header counts as part of that article.
    """
    char_offsets = sizes_to_offsets(
        [len(line.text) - line.link_chars for line in lines]
    )
    headline_offsets = sizes_to_offsets([line.block.tag == "h1" for line in lines])
    boilerplate = set()
    for block in blocks[1:]:
        if block.parent in boilerplate:
            owner = block.container.parent
            if (
                not (
                    block.tag in HEADING_TAGS
                    and block.container.tag == "header"
                    and owner.is_article
                )
                or owner in boilerplate
            ):
                boilerplate.add(block)
        elif block.parent.block in boilerplate:
            boilerplate.add(block)
        elif block.is_furniture:
            has_headline = (
                headline_offsets[block.end] > headline_offsets[block.first]
                and block.tag != "header"
            )
            if not (
                has_headline
                and 2 * (char_offsets[block.end] - char_offsets[block.first])
                > char_offsets[-1]
            ):
                boilerplate.add(block)
    return boilerplate


def _group_content_lines(
    lines: list[Line], boilerplate: set[Element]
) -> list[list[int]]:
    """Group the indices of non-boilerplate lines into candidate texts.

    Containers with the same path of tags and classes belong to one group, unless a menu or a headline separates
    them. Articles and table cells always form their own groups.
    """
    groups = []
    latest_by_key = {}
    group_by_container = {}
    break_count = 0
    for i, line in enumerate(lines):
        if line.block in boilerplate:
            continue
        break_count += _is_link_line(line) or line.block.tag == "h1"
        container = line.block.container
        if container not in group_by_container:
            container_key = (
                container
                if container.is_article or container.tag == "td"
                else container.path
            )
            key = container_key, line.block is container
            prev_group, prev_break_count = latest_by_key.get(key, (None, None))
            group_by_container[container] = key, (
                prev_group if prev_break_count == break_count else []
            )
        key, group = group_by_container[container]
        if not group:
            groups.append(group)
        group.append(i)
        latest_by_key[key] = group, break_count
    return groups


def _find_article_sections(
    lines: list[Line],
    blocks: list[Element],
    dense_chars: np.ndarray,
    container: Element,
    headline_idx: int | None,
) -> list[range]:
    """Return the line ranges of dense sections in the same text as ``container``, regardless of class names.

    Candidates must follow the headline. They are the siblings of the section elements enclosing ``container``, plus
    the contents of the headline's container if that also encloses ``container``. Articles are kept separate.
    """
    ancestors = set()
    while container:
        ancestors.add(container)
        container = container.parent
    section_parents = {
        element.parent for element in ancestors if element.tag == "section"
    }
    spans = [
        range(block.first, block.end)
        for block in blocks
        if block.tag == "section" and block.parent in section_parents
    ]
    if headline_idx is not None:
        headline_container = lines[headline_idx].block.container
        if (
            headline_container in ancestors
            and headline_container.tag not in PAGE_LEVEL_TAGS
        ):
            children = [
                block
                for block in blocks[1:]
                if block.parent.block is headline_container and not block.is_article
            ]
            spans += [range(block.first, block.end) for block in children]
            spans += [
                range(i, i + 1)
                for i in range(headline_idx, headline_container.end)
                if lines[i].block is headline_container
            ]
        spans = [span for span in spans if span.start > headline_idx]
    char_offsets = sizes_to_offsets(dense_chars)
    return [
        span for span in spans if char_offsets[span.stop] > char_offsets[span.start]
    ]


def _select_content_region(
    lines: list[Line],
    blocks: list[Element],
    boilerplate: set[Element],
    dense_chars: np.ndarray,
) -> list[Line]:
    """Select the headline and the group with the most ``dense_chars``, extended to related sections or its article."""
    headline_indices = [
        i
        for i, line in enumerate(lines)
        if line.block.tag == "h1" and line.block not in boilerplate
    ]
    lead_idx = next(
        (
            i
            for i in np.flatnonzero(dense_chars)
            if headline_indices and i > headline_indices[0]
        ),
        None,
    )
    scores = dense_chars.astype(float)
    scores[headline_indices] = dense_chars[headline_indices] > 0
    best_group = max(
        _group_content_lines(lines, boilerplate),
        key=lambda group: scores[group].sum()
        * (HEADLINE_PREFERENCE if lead_idx in group else 1),
    )
    first_container, last_container = (
        lines[i].block.container for i in (best_group[0], best_group[-1])
    )
    first, end = (
        (best_group[0], best_group[-1] + 1)
        if first_container.tag in PAGE_LEVEL_TAGS
        else (first_container.first, last_container.end)
    )
    if articles := [
        block
        for block in blocks
        if block.is_article and block.first <= first and end <= block.end
    ]:
        first, end = articles[-1].first, articles[-1].end
    headline_idx = max((i for i in headline_indices if i < end), default=None)
    if not articles:
        for section in _find_article_sections(
            lines, blocks, dense_chars, first_container, headline_idx
        ):
            first, end = min(first, section.start), max(end, section.stop)
    if headline_idx is None or headline_idx >= first:
        return lines[first:end]
    # If the headline's container encloses the region, the lines between the two are the article's introduction.
    headline_container = lines[headline_idx].block.container
    encloses_region = (
        headline_container.end >= end and headline_container.tag not in PAGE_LEVEL_TAGS
    )
    return (
        lines[headline_idx:end]
        if encloses_region
        else [lines[headline_idx], *lines[first:end]]
    )
