"""Main-text extraction from web pages using text-to-tag ratios (based on Weninger et al., 2010).

The standard library's streaming parser splits a page into lines, one per text block, regardless of source
line wrapping. Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and the ratios are
thresholded into two clusters. Elements containing the dense (high-ratio) lines are the content regions.
Regions are kept whole to preserve an article's headings and short paragraphs. Adjacent sibling sections
are merged into one region.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
_VOID_TAGS = _words(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _words(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_BOILERPLATE_TAGS = _words("aside dialog footer form header menu nav")
_CONTAINER_TAGS = _words("article body center div html main section td")
_SECTION_TAGS = _words("div section")
_BLOCK_TAGS = (_CONTAINER_TAGS | _BOILERPLATE_TAGS) | _words(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "li ol p pre summary table tbody tfoot th thead tr ul"
)
_HEADING_TAGS = _words("h1 h2 h3 h4 h5 h6")
# Elements whose end tag may be omitted before a sibling, mapped to their parent tags.
_ITEM_PARENT_TAGS = {
    "li": ("ul", "ol", "menu"),
    "dd": ("dl",),
    "dt": ("dl",),
    "td": ("tr", "table"),
    "th": ("tr", "table"),
}
# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_NAMES = _words(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget"
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASSES = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The parser raises on character references with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_GAUSSIAN_KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
# Minimum dense text, as a fraction of the largest region's, for a region or section group to count as content.
_MIN_REGION_SHARE = 0.3
# This many consecutive link-heavy lines are treated as a menu, even inside a content region.
_MENU_LINES = 3


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its line range and the state inherited from its ancestors.

    ``furniture`` is the nearest boilerplate element (itself or an ancestor); ``unseen`` means hidden or skipped.
    """

    tag: str
    first: int
    stop: int | None = None
    container: "_Element | None" = field(default=None, repr=False)
    article: "_Element | None" = field(default=None, repr=False)
    furniture: "_Element | None" = field(default=None, repr=False)
    unseen: bool = False

    def encloses(self, other: "_Element") -> bool:
        return (
            self is not other and self.first <= other.first and other.stop <= self.stop
        )


class _Line(NamedTuple):
    text: str
    link_chars: int
    tags: int
    is_heading: bool
    inside: _Element

    @property
    def container(self) -> _Element:
        return (
            self.inside if self.inside.tag in _CONTAINER_TAGS else self.inside.container
        )

    @property
    def is_prose(self) -> bool:
        return self.is_heading or 2 * self.link_chars < len(self.text)


class _LineParser(HTMLParser):
    """Parse HTML into text lines, tracking a stack of open elements instead of building a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self._open = [_Element("html", 0)]
        self._depths = {}
        self._pieces = []
        self._link_chars = 0
        self._tags = 0

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        return (self._depths.get(tag) or (0,))[-1]

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1]
                self.lines.append(
                    _Line(
                        text,
                        self._link_chars,
                        self._tags,
                        element.tag in _HEADING_TAGS,
                        element,
                    )
                )
                self._tags = 0
            self._pieces, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_line()
            element = self._open.pop()
            element.stop = len(self.lines)
            self._depths[element.tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._open[-1].unseen:
                self._end_line()
            if (
                tag != "br"
                and self._depth("p")
                and not any(
                    self._depth(name) > self._depth("p") for name in _SKIPPED_TAGS
                )
            ):
                self._close_from(self._depth("p"))
            if tag in _ITEM_PARENT_TAGS and self._depth(tag) > max(
                map(self._depth, _ITEM_PARENT_TAGS[tag])
            ):
                self._close_from(self._depth(tag))
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        container = parent if parent.tag in _CONTAINER_TAGS else parent.container
        element = _Element(
            tag,
            len(self.lines),
            None,
            container,
            parent.article,
            parent.furniture,
            parent.unseen,
        )
        keywords, is_hidden = _read_attributes(attrs) if attrs else (set(), False)
        boilerplate_hints = (
            keywords & _BOILERPLATE_NAMES
            if tag not in ("html", "body", "main")
            else set()
        )
        boilerplate_hints = (boilerplate_hints | {tag} & _BOILERPLATE_TAGS) - (
            {"header"} if parent.article else set()
        )
        element.unseen |= is_hidden or tag in _SKIPPED_TAGS
        if boilerplate_hints:
            element.furniture = element
        elif tag == "article":
            element.article = parent.article or element
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_from(depth)
        elif tag in ("p", "br") and not self._open[-1].unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._depth("a"):
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` up to the next ``>`` as a comment, as browsers do; the base class raises on most such input."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close_from(1)
        self._open[0].stop = len(self.lines)


def _read_attributes(attrs: list[tuple[str, str | None]]) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role attributes, and whether the element is hidden."""
    keywords, is_hidden = set(), False
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            keywords.update(
                map(str.lower, _NAME_PARTS.findall(_STATE_CLASSES.sub("", value)))
            )
        is_hidden |= (
            name == "hidden"
            or name == "style"
            and bool(_INVISIBLE_STYLE.search(value or ""))
        )
    return keywords, is_hidden


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of one line, renormalised at the page boundaries."""
    middle = slice(len(_GAUSSIAN_KERNEL) // 2, len(_GAUSSIAN_KERNEL) // 2 + len(ratios))
    return (
        np.convolve(ratios, _GAUSSIAN_KERNEL)[middle]
        / np.convolve(np.ones(len(ratios)), _GAUSSIAN_KERNEL)[middle]
    )


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values above the best two-cluster (Otsu) threshold, or all True if they are all equal."""
    sorted_values = np.sort(values)
    lower_counts = np.arange(1, len(values))
    if sorted_values[-1] - sorted_values[0] < 1e-9:
        return np.ones(len(values), bool)
    between_class_variance = np.cumsum(sorted_values - sorted_values.mean())[
        :-1
    ] ** 2 / (lower_counts * lower_counts[::-1])
    return values > sorted_values[between_class_variance.argmax()]


def _find_region(line: _Line) -> _Element:
    """Return the line's enclosing article, falling back to the nearest multi-line container or ``<main>``."""
    if line.inside.article:
        return line.inside.article
    region = line.container
    while region.container and region.stop - region.first < 2 and region.tag != "main":
        region = region.container
    return region


def _non_boilerplate_mask(lines: list[_Line]) -> list[bool]:
    """Return a mask of the lines outside boilerplate elements such as menus and sidebars.

    Some sites wrap the whole page in a form, or name the wrapper after its sidebar. If every line is
    flagged as boilerplate, a form or generic container with a heading and most of the text is treated
    as such a wrapper, and its lines are kept.
    """
    wrapper = None
    if all(line.inside.furniture for line in lines):
        sizes = Counter()
        for line in lines:
            sizes[line.inside.furniture] += len(line.text) - line.link_chars
        ((largest, size),) = sizes.most_common(1)
        has_heading = any(
            line.is_heading and line.inside.furniture is largest for line in lines
        )
        if (
            largest.tag in {"form", *_CONTAINER_TAGS}
            and has_heading
            and 2 * size > sizes.total()
        ):
            wrapper = largest
    return [line.inside.furniture is wrapper for line in lines]


def _count_dense_chars(lines: list[_Line], eligible: list[bool]) -> list[int]:
    """Return the non-link character count of each eligible dense line, and 0 for all other lines.

    A line is dense if its smoothed text-to-tag ratio is in the upper cluster or its unsmoothed ratio is the highest.
    """
    char_counts = (
        np.array([max(len(line.text) - line.link_chars, 0) for line in lines])
        * eligible
    )
    # Use a log scale so that one very long paragraph does not form the upper cluster on its own.
    ratios = np.log1p(char_counts / np.maximum([line.tags for line in lines], 1))
    return (
        char_counts * (upper_cluster_mask(smooth(ratios)) | (ratios == ratios.max()))
    ).tolist()


def _group_adjacent_sections(
    lines: list[_Line],
    regions: list[_Element],
    eligible: list[bool],
    dense_chars: list[int],
) -> dict[_Element, _Element]:
    """Map each region with dense text to the first in its group of adjacent sibling sections, or to itself.

    Only link-heavy lines and sparse text without a heading separate two sections. A wrapper that adds
    nothing but headings is treated as the section it contains.
    """
    separator_flags = (
        is_eligible
        and not (
            n_chars
            or line.is_prose
            and (line.is_heading or lines[line.container.first].is_heading)
        )
        for line, is_eligible, n_chars in zip(lines, eligible, dense_chars)
    )
    separator_counts = list(accumulate(separator_flags, initial=0))
    wrappers = {}
    heads_by_boundary = {}
    group_heads = {
        region: region for region, n_chars in zip(regions, dense_chars) if n_chars
    }
    for region in group_heads:
        if region.tag in _SECTION_TAGS:
            section = region
            while section not in wrappers and _is_wrapped(lines, section):
                section = section.container
            section = wrappers[region] = wrappers.get(section, section)
            head = heads_by_boundary.get(
                (section.container, separator_counts[section.first]), region
            )
            group_heads[region] = heads_by_boundary[
                section.container, separator_counts[section.stop]
            ] = head
    return group_heads


def _is_wrapped(lines: list[_Line], section: _Element) -> bool:
    parent = section.container
    preceding_lines = (lines[index] for index in range(parent.first, section.first))
    return (
        parent.tag in _SECTION_TAGS
        and parent.stop == section.stop
        and all(line.is_heading for line in preceding_lines)
    )


def _select_content_regions(
    lines: list[_Line],
    regions: list[_Element],
    eligible: list[bool],
    dense_chars: list[int],
) -> dict[_Element, _Element]:
    """Select the regions whose group has enough dense text, mapping each to the first region in its group.

    ``<article>`` and ``<main>`` regions are preferred.
    """
    sizes, direct_sizes = Counter(), Counter()
    for line, region, n_chars in zip(lines, regions, dense_chars):
        if n_chars:
            sizes[region] += n_chars
            direct_sizes[region] += n_chars * (line.container is region)
    article_sizes = Counter(
        {
            region: size
            for region, size in sizes.items()
            if region.tag in ("article", "main")
        }
    )
    if article_sizes.total() >= _MIN_REGION_SHARE * sizes.total():
        # If there is no <article> region, keep the child sections of <main> along with its direct text.
        main_regions = (
            set()
            if any(region.tag == "article" for region in article_sizes)
            else set(article_sizes)
        )
        sizes = article_sizes | Counter(
            {
                region: size
                for region, size in sizes.items()
                if region.container in main_regions
            }
        )
    if not sizes:
        return {}
    # Single-line containers around the largest region are page layout, so its ancestors count only their direct text.
    ((largest, max_size),) = sizes.most_common(1)
    adjusted_sizes = {
        region: direct_sizes[region] if region.encloses(largest) else size
        for region, size in sizes.items()
    }
    group_heads = _group_adjacent_sections(lines, regions, eligible, dense_chars)
    group_sizes = Counter()
    for region, size in adjusted_sizes.items():
        group_sizes[group_heads[region]] += size
    selected_heads = {
        head
        for head, total in group_sizes.items()
        if total >= _MIN_REGION_SHARE * max_size
    }
    return {
        region: group_heads[region]
        for region, size in adjusted_sizes.items()
        if size and group_heads[region] in selected_heads
    }


def _find_region_start(lines: list[_Line], region: _Element, start: int) -> int:
    """Return a region's start line, extending a generic container back to a heading and any lead just above it."""
    if region.tag not in ("article", "main"):
        for index in reversed(range(start)):
            if (
                lines[index].container is not region.container
                or not lines[index].is_prose
            ):
                break
            if lines[index].is_heading:
                return index
    return start


def _extract_content_blocks(lines: list[_Line]) -> list[str]:
    eligible = _non_boilerplate_mask(lines)
    regions = [_find_region(line) for line in lines]
    content_regions = _select_content_regions(
        lines, regions, eligible, _count_dense_chars(lines, eligible)
    )
    line_ranges = {}
    for index, (line, region) in enumerate(zip(lines, regions)):
        if region in content_regions and eligible[index] and line.is_prose:
            line_ranges[content_regions[region]] = (
                line_ranges.get(content_regions[region], (index,))[0],
                index + 1,
            )
    content_mask = np.zeros(len(lines), bool)
    for region, (start, stop) in line_ranges.items():
        content_mask[_find_region_start(lines, region, start) : stop] = True

    blocks = []
    for is_prose, group in groupby(
        (lines[i] for i in np.flatnonzero(content_mask & eligible)),
        lambda line: line.is_prose,
    ):
        texts = [line.text for line in group]
        if is_prose or len(texts) < _MENU_LINES:
            blocks += texts
    return blocks


def html_to_main_text(html: str | None) -> str:
    """Return a page's main content as newline-separated text blocks in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html or ""))
    parser.close()
    return "\n".join(_extract_content_blocks(parser.lines)) if parser.lines else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the main content extracted from each row's full ``html`` page.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to one space.
    Pages that are null, empty or have no content yield an empty string, and malformed markup is parsed on
    a best-effort basis. Rows are processed independently, so IDs, duplicates and other columns have no effect.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        encoded_pages = (
            html.as_py() or b"" for html in html_batch.cast(pa.large_binary())
        )
        return pa.array(
            [
                html_to_main_text(html.decode(errors="replace"))
                for html in encoded_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf("html"))
