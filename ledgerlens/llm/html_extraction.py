"""Extract the main text of web pages using text-to-tag ratios.

See Weninger, Hsu and Han, "CETR: content extraction via tag ratios" (WWW 2010). A page is read as a
stream of parser events and split into lines at block tags. The lines' text-to-tag ratios are
smoothed and split into two clusters. Notices and comments can be dense too, so the article is the
region that holds most of the dense cluster, from its title to the last region that continues it.
Within an ``article`` element, each container is classified separately.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.html_lines import Line, parse_html_lines
from ledgerlens.llm.workers import broadcast_arrow_udf, sanitized_text

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0

# Score multiplier for dense text under the title, applied again inside ``article`` or ``main``.
_EMPHASIS = 8

# Maximum number of lines, such as a byline and a lead, between a title and the body.
_LEAD_LINES = 4

# Inline tags allowed in a plain list item or table cell: enough for one emphasis or link.
_PLAIN_TAGS = 2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: the article in ``html``, without boilerplate, comments, scripts and markup.

    Character references are decoded, and whitespace within a block is collapsed. Unclosed and
    unmatched tags are tolerated, and pages are never truncated. A null page, or one without
    content, yields an empty string. Ties between regions go to the first. The result depends only
    on the HTML, so duplicate rows get identical results. An existing ``text`` column is replaced.
    """
    extract_udf = broadcast_arrow_udf(pages.sparkSession, _extract_text_batch, "string")
    return pages.withColumn("text", extract_udf(sanitized_text("html")))


def extract_page_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Return a page's content blocks in document order, separated by blank lines.

    Boilerplate, and text outside a marked article, is treated as markup and gets a ratio of zero.
    A content region is kept whole, including headings and short paragraphs. Tag-heavy containers
    that fall outside the dense cluster are dropped only within an ``article``.
    """
    lines = parse_html_lines(html)
    eligible = _content_candidate_mask(lines)
    if not eligible.any():
        return ""
    lengths = np.array([len(line.text) for line in lines]) * eligible
    ratios = lengths / [max(line.tags, 1) for line in lines]
    # Use a log scale so that one very long paragraph does not form its own cluster.
    densities = np.log1p(ratios)
    smoothed = smooth(densities, smoothing)
    # Smoothing may raise a short line's density, unless it has more tags than characters.
    smoothed[ratios < min(1, ratios.max())] = 0
    threshold = two_means_threshold(smoothed)
    is_paragraph = densities >= threshold
    eligible &= ~_sparse_container_mask(
        lines, eligible, is_paragraph, smoothed - threshold
    )
    dense_lengths = lengths * (is_paragraph | (smoothed >= threshold))

    first, last = _find_body_bounds(lines, eligible, dense_lengths, is_paragraph)
    title_index = _find_preceding_title(lines, first)
    selected = [
        title_index,
        *(n for n in range(title_index + 1, last + 1) if eligible[n]),
    ]
    return "\n\n".join(lines[n].text for n in selected)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel of standard deviation ``sigma``."""
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted, weights = (np.convolve(x, kernel) for x in (values, np.ones(len(values))))
    return (weighted / weights)[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the minimum-variance two-way split.

    A zero is appended to represent markup, so that a content-only page is not split in two.
    """
    sorted_values = np.sort(np.append(values, 0))
    lower_counts = np.arange(1, len(sorted_values))
    deviation_sums = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(deviation_sums**2 / (lower_counts * lower_counts[::-1]))
    ]


def _content_candidate_mask(lines: list[Line]) -> np.ndarray:
    """Flag candidate content lines: not links, boilerplate or text outside a marked article."""
    allowed_ids = {0, *_find_content_wrappers(lines)}
    candidates = np.array(
        [not line.is_link and line.furniture in allowed_ids for line in lines], bool
    )
    marked = candidates & np.array([line.is_marked for line in lines], bool)
    titles = candidates & np.array([line.is_title for line in lines], bool)
    # If the title is elsewhere, the marked elements may be just comments or teasers.
    use_marked = (marked & titles).any() if titles.any() else marked.any()
    return marked if use_marked else candidates


def _find_content_wrappers(lines: list[Line]) -> list[int]:
    """Find boilerplate-like elements with a title and more text than the non-boilerplate lines.

    Some sites put everything in a form or a class such as "sidebar-left", or never close a menu.
    """
    groups = defaultdict(list)
    for line in lines:
        if not line.is_link:
            groups[line.furniture].append(line)
    lengths = {
        element_id: sum(len(line.text) for line in group)
        for element_id, group in groups.items()
    }
    return [
        element_id
        for element_id, group in groups.items()
        if lengths[element_id] > lengths.get(0, 0)
        and any(line.is_title and (line.is_marked or len(group) > 2) for line in group)
    ]


def _iter_container_ranges(lines: list[Line]) -> Iterator[range]:
    """Yield the line range of each container, children before their parents."""
    starts = []
    for n, line in enumerate(lines):
        while len(starts) > line.shared_depth:
            yield range(starts.pop(), n)
        starts += [n] * (line.depth - len(starts))
    yield from (range(start, len(lines)) for start in reversed(starts))


def _sparse_container_mask(
    lines: list[Line],
    eligible: np.ndarray,
    is_paragraph: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Flag article lines in tag-heavy containers whose mean density is below the threshold.

    Containers with a paragraph or title are kept. So are headings, lists and tables, which fall
    outside the dense cluster because they are short rather than tag-heavy.
    """
    is_tag_heavy = eligible & [
        line.inline_tags > _PLAIN_TAGS and not line.is_heading for line in lines
    ]
    is_content = is_paragraph | [line.is_title for line in lines]
    metrics = np.column_stack([eligible, is_tag_heavy, is_content, margins * eligible])
    prefix_sums = np.vstack([np.zeros(4), metrics.cumsum(axis=0)])
    is_sparse = np.zeros(len(lines), bool)
    for span in _iter_container_ranges(lines):
        n_eligible, n_tag_heavy, n_content, margin = (
            prefix_sums[span.stop] - prefix_sums[span.start]
        )
        if margin < 0 and not n_content and 2 * n_tag_heavy >= n_eligible:
            is_sparse[span.start : span.stop] = True
    return is_sparse & [line.region.is_article for line in lines]


def _find_body_bounds(
    lines: list[Line],
    eligible: np.ndarray,
    dense_lengths: np.ndarray,
    is_paragraph: np.ndarray,
) -> tuple[int, int]:
    """Return the first and last line index of the top-scoring region and its continuations."""

    def has_title(group: list[int]) -> bool:
        """Check whether the group contains or follows a title.

        One lead paragraph may come in between if the title's region is a parent or sibling.
        """
        if any(lines[n].is_title for n in group):
            return True
        title_index = _find_preceding_title(lines, group[0])
        title = lines[title_index]
        parent = lines[group[0]].region.parent
        max_leads = 1 if parent in (title.region.number, title.region.parent) else 0
        return (
            title.is_title
            and int(is_paragraph[title_index + 1 : group[0]].sum()) <= max_leads
        )

    def score_group(group: list[int]) -> int:
        n_boosts = has_title(group) + lines[group[0]].is_marked
        return dense_lengths[group].sum() * _EMPHASIS**n_boosts

    groups = _group_lines_by_region(lines, eligible)
    best_group = max(groups, key=score_group)
    best_region = lines[best_group[0]].region
    if best_region.is_article:
        return best_group[0], best_group[-1]
    first_paragraph = next((n for n in best_group if is_paragraph[n]), best_group[0])
    start = next(
        (n for n in reversed(range(first_paragraph + 1)) if lines[n].is_title), 0
    )

    def is_continuation(group: list[int]) -> bool:
        region = lines[group[0]].region
        if region.number == best_region.parent and lines[group[0]].is_title:
            return True
        # Notices and comments next to the article have only one paragraph per container.
        n_containers = len({lines[n].region.number for n in group})
        return (
            region.parent in (best_region.parent, best_region.number)
            and is_paragraph[group].sum() > n_containers
        )

    def get_body_start(body: list[int]) -> int:
        return start if start in body else min(body)

    body = best_group + [
        n for group in groups if is_continuation(group) for n in group if n >= start
    ]
    comments = _find_comment_lines(lines, groups, is_paragraph)
    body += [
        n
        for n in _find_article_container(
            lines, _find_preceding_title(lines, get_body_start(body)), best_group
        )
        if n >= start
        and dense_lengths[n]
        and n not in comments
        and not lines[n].region.is_article
    ]
    return get_body_start(body), max(body)


def _find_article_container(
    lines: list[Line], title_index: int, group: list[int]
) -> range:
    """Return the line range of the group's ``main``, or the container it shares with its title."""
    first = min(title_index, group[0])
    last = group[-1]
    enclosing = [
        span for span in _iter_container_ranges(lines) if first in span and last in span
    ]
    n_unmarked = np.cumsum([0, *(not line.is_marked for line in lines)])
    marked = [
        span for span in enclosing if n_unmarked[span.start] == n_unmarked[span.stop]
    ]
    return marked[-1] if marked else next(iter(enclosing), range(len(lines)))


def _find_comment_lines(
    lines: list[Line], groups: list[list[int]], is_paragraph: np.ndarray
) -> set[int]:
    """Find lines in comment threads: repeated containers in which every paragraph has a byline."""

    def continues_container(n: int, depth: int) -> bool:
        return 0 < n < len(lines) and lines[n].shared_depth >= depth

    def is_byline(line: Line) -> bool:
        return not line.is_heading and line.inline_tags > 0

    def get_entry_range(n: int) -> range:
        first, stop, depth = n, n + 1, lines[n].depth
        while continues_container(first, depth) and not is_paragraph[first - 1]:
            first -= 1
        while continues_container(stop, depth) and not is_paragraph[stop]:
            stop += 1
        return range(first, stop)

    comment_indices = set()
    for group in groups:
        entries = {n: get_entry_range(n) for n in group if is_paragraph[n]}
        has_byline = (
            any(map(is_byline, lines[entry.start : n])) for n, entry in entries.items()
        )
        if len({lines[n].region.number for n in entries}) > 1 and all(has_byline):
            comment_indices.update(*entries.values())
    return comment_indices


def _group_lines_by_region(lines: list[Line], eligible: np.ndarray) -> list[list[int]]:
    """Group eligible line indices by region.

    Named sections and single-line wrappers that share a template slot are merged, except articles.
    """
    line_counts = Counter(line.region.number for line in lines)
    parent_ids = {line.region.parent for line in lines}
    groups = defaultdict(list)
    for n in np.flatnonzero(eligible).tolist():
        region = lines[n].region
        wraps_one_line = (
            line_counts[region.number] == 1 and region.number not in parent_ids
        )
        is_mergeable = not region.is_article and (region.is_named or wraps_one_line)
        groups[region.slot, None if is_mergeable else region.number].append(n)
    return list(groups.values())


def _find_preceding_title(lines: list[Line], body_start: int) -> int:
    """Return the index of the title preceding ``body_start``, or ``body_start`` if there is none.

    A title in boilerplate, or outside the marked article, is treated as the site name unless it
    opens a container that also holds the body.
    """
    body_line = lines[body_start]
    for n in reversed(range(max(body_start - _LEAD_LINES - 1, 0), body_start + 1)):
        line = lines[n]
        if line.is_title:
            is_outside = body_line.region.is_article and not line.is_marked
            is_detached = is_outside or line.furniture not in (0, body_line.furniture)
            parent_id = line.region.parent
            opens_parent = (
                n > 0
                and lines[n - 1].region.number < parent_id == body_line.region.parent
            )
            return n if opens_parent or not is_detached else body_start
        if line.is_link and not line.is_marked:
            break
    return body_start


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_page_text(html) for html in pages.to_pylist()], pa.string()
    )
