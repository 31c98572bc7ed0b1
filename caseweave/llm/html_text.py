"""Main-text extraction using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Parser events are grouped into one line per text block, so minified and indented pages give the same result. Each
line's text-to-tag ratio is smoothed over its neighbours and clustered into content and non-content. A region (the
lines of one container) is kept in full if most of its text is content, which preserves headlines and short paragraphs.

Semantic markup only weights the text in the ratios, so the same algorithm applies to pages without such hints.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from caseweave.llm.frames import with_struct_fields
from caseweave.llm.texts import map_texts

SMOOTHING_SIGMA = 1.0
# If <article> or <main> contains text, the total weight of all other text is capped at this fraction of its weight.
NON_ARTICLE_WEIGHT = 0.02
# Characters per tag at which a line is clearly prose. Ratios are clipped here so outliers can't inflate the threshold.
PROSE_TEXT_TAG_RATIO = 400
PARAGRAPH_CHARS = 200
MAX_LINK_DENSITY = 0.8

CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form table center dialog".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd menu blockquote pre figure figcaption address caption tr th td
    details summary fieldset title""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
AUTO_CLOSING_TAGS = frozenset("p li dt dd option a".split())

# Elements whose text is always ignored, and elements that contain boilerplate.
HIDDEN_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas select textarea button".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
# Keywords in id, class and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs header masthead banner footer contentinfo sidebar aside
    complementary related widget ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent
    notice alert dialog popup modal newsletter subscribe share social comment comments reply replies""".split()
)
# Modifier classes such as has-sidebar or tag-menu describe the article and don't mark the element as boilerplate.
MODIFIER_CLASS_PATTERN = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")


class Line(NamedTuple):
    """A text block with its non-link character count, preceding tag count, region, and article/boilerplate flags."""

    text: str
    n_plain: int
    n_tags: int
    region: int
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    tag: str
    region: int = 0
    in_article: bool = False
    is_furniture: bool = False
    is_unseen: bool = False


class _LineParser(HTMLParser):
    """Streaming parser that collects lines. Tracks only the stack of open elements and tolerates unclosed tags."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._n_open = Counter()
        self._n_regions = 0
        self._parts = []
        self._n_linked = 0
        self._n_tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
        self._n_tags += 1
        if tag in VOID_TAGS:
            return
        current_tag = self._open[-1].tag
        if (current_tag == "p" and tag in BLOCK_TAGS) or (
            current_tag == tag and tag in AUTO_CLOSING_TAGS
        ):
            self._n_open[self._open.pop().tag] -= 1
        _, region, in_article, is_boilerplate, is_hidden = self._open[-1]
        if tag == "article" or (tag in CONTAINER_TAGS and not self._n_open["article"]):
            region = self._n_regions = self._n_regions + 1
        if tag in ("html", "body", "main"):
            is_boilerplate = False
        elif attrs or tag in BOILERPLATE_TAGS:
            hints = _find_boilerplate_keywords(attrs) | (BOILERPLATE_TAGS & {tag})
            # A header inside an article contains the headline, so it is not boilerplate.
            is_boilerplate |= bool(
                hints - {"header"} if self._n_open["article"] else hints
            )
        is_hidden |= tag in HIDDEN_TAGS or any(name == "hidden" for name, _ in attrs)
        self._open.append(
            _Element(
                tag,
                region,
                in_article or tag in ("article", "main"),
                is_boilerplate,
                is_hidden,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        element = self._open[-1]
        if element.is_unseen or (not self._parts and data.isspace()):
            return
        self._parts.append((data, element))
        if self._n_open["a"]:
            self._n_linked += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Treat `<![` as a comment, as browsers do. Older `HTMLParser` versions raise an error if it is malformed."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()

    def _end_line(self) -> None:
        if not self._parts:
            return
        content_parts = [part for part in self._parts if not part[1].is_furniture]
        parts = (
            content_parts
            if any(data.strip() for data, _ in content_parts)
            else self._parts
        )
        if text := " ".join("".join(data for data, _ in parts).split()):
            _, region, in_article, is_boilerplate, _ = parts[0][1]
            n_plain = max(len(text) - self._n_linked, 0)
            self.lines.append(
                Line(
                    text,
                    n_plain,
                    max(self._n_tags, 1),
                    region,
                    in_article,
                    is_boilerplate,
                )
            )
        self._parts, self._n_linked, self._n_tags = [], 0, 0


def _find_boilerplate_keywords(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    attr_values = " ".join(
        value for name, value in attrs if value and name in ("id", "class", "role")
    ).lower()
    return BOILERPLATE_KEYWORDS.intersection(
        re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", attr_values))
    )


def parse_lines(html: str) -> list[Line]:
    """Parse a page into text blocks in document order, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.lines


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def compute_content_threshold(values: np.ndarray) -> float:
    """Return the 2-means boundary with the lower centroid fixed at 0, so that content-only pages are kept in full."""
    threshold = 0.0
    while (boundary := values[values >= threshold].mean() / 2) > threshold:
        threshold = boundary
    return threshold


def _compute_content_mask(
    density: np.ndarray,
    weighted_chars: np.ndarray,
    regions: np.ndarray,
    in_article: np.ndarray,
    sigma: float,
) -> np.ndarray:
    """Return a boolean mask of the lines that belong to content regions."""
    smoothed = gaussian_smooth(density, sigma)
    threshold = compute_content_threshold(smoothed)
    content_chars = np.bincount(regions, weighted_chars * (smoothed >= threshold))
    is_article = np.bincount(regions, in_article) > 0
    is_candidate = (
        (content_chars > 0)
        & (is_article | (2 * content_chars >= np.bincount(regions, weighted_chars)))
    )[regions]
    # Smoothing also boosts regions next to the article, so its first and last regions must be dense and long enough.
    is_dense = (np.bincount(regions, density >= threshold) > 0)[regions]
    is_long_enough = (content_chars >= min(PARAGRAPH_CHARS, content_chars.max()))[
        regions
    ]
    is_confident = (is_candidate & is_dense & is_long_enough) | (
        (regions == content_chars.argmax()) & content_chars.any()
    )
    return is_confident | (
        is_candidate
        & (is_confident.cumsum() > 0)
        & (is_confident[::-1].cumsum()[::-1] > 0)
    )


def html_to_main_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Return the lines of a page's content regions, joined by newlines."""
    lines = parse_lines(html)
    if not lines:
        return ""
    texts, *fields = zip(*lines)
    n_plain, n_tags, regions, in_article, is_boilerplate = map(np.array, fields)
    lengths = np.array([len(text) for text in texts])
    weighted_chars = np.where(is_boilerplate, 0.0, n_plain)
    if article_chars := weighted_chars[in_article].sum():
        weighted_chars[~in_article] *= (
            NON_ARTICLE_WEIGHT * article_chars / weighted_chars.sum()
        )

    density = np.sqrt(np.minimum(weighted_chars / n_tags, PROSE_TEXT_TAG_RATIO))
    is_content = (
        _compute_content_mask(density, weighted_chars, regions, in_article, sigma)
        & ~is_boilerplate
    )

    # Treat two or more consecutive link-heavy lines as a menu, even inside a content region.
    is_link = np.pad(is_content & (n_plain < (1 - MAX_LINK_DENSITY) * lengths), 1)
    in_menu = is_link[1:-1] & (is_link[:-2] | is_link[2:])
    return "\n".join(text for text, keep in zip(texts, is_content & ~in_menu) if keep)


def extract_main_text(
    pages_df: DataFrame, html: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Add `text`, the page's main content without boilerplate, and `n_chars`, its length in code points.

    Null, empty and boilerplate-only pages produce an empty string. Malformed or truncated markup is parsed on a
    best-effort basis, and plain text is treated as a single block.
    """
    if sigma <= 0:
        raise ValueError("The width of the smoothing must be above 0")

    def extract_batch(documents: Iterator[bytes]) -> Iterator[tuple[str, int]]:
        for data in documents:
            text = html_to_main_text(data.decode(errors="replace"), sigma)
            yield text, len(text)

    return with_struct_fields(
        pages_df, map_texts(html, extract_batch, "text string, n_chars long")
    )
