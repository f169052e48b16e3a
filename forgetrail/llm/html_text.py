"""Main text of web pages, by text-to-tag ratio.

A streaming parser turns a page into lines, one per block element. Each line
has a ratio of characters to tags. Smoothed with a Gaussian over neighbouring
lines, high ratios cluster where the content is: lines above the threshold (the
mean of the smoothed ratios) vote, by length, for the region that holds them,
which is the outermost article or main element. On pages without these it is
the innermost part of the body that holds nearly all of the content lines.
Regions are kept whole, so a short paragraph or a heading inside an article stays.
A short article without votes stays as well, unless it consists of links.

Elements that never hold content are left out while parsing, by name or by a
word in their class, id or role: menus, headers and footers of the page,
sidebars, forms, notices, adverts and reader comments. A wrapper with such a word
stays if the page's main element or most of its text is inside. So does a part of
an article named after a tool, such as a search, if its ratio of characters to
tags is at least a quarter of the page's.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset(["article", "main"])
PARTS = frozenset(["body", "div", "section", "td"])
NEARLY_ALL = 0.8
PROSE = 0.25
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea".split()
)
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|footer|gdpr|login|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE
)
# Of these words, those that may also tell what a part of an article is about.
TOOL_NAMES = re.compile(r"(?:^|[\s_-])(?:login|menu|navigation|notice|promo\w*|search|social|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
# An open element of these names ends where the next of the same kind starts.
CLOSED_BY_NEXT = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

# A comment or tag that the end of the page cuts off.
CUT_OFF = re.compile(r"<(?:!--(?:(?!-->)[\s\S])*|[a-zA-Z/!?][^<>]*)\Z")


@dataclass
class Line:
    region: int
    part: int = 0
    named: int = 0
    words: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


class PageLines(HTMLParser):
    """Lines of a page in order; each knows its region, part and named element (0: none) and the tags seen in it.

    Named elements are those with a word of ``LEFT_OUT_NAMES``. ``parts`` and
    ``named`` hold the number of the enclosing one for each; it is always smaller.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int, int]] = []  # name, left out, region, part, named
        self.lines = [Line(0)]
        self.regions = 0
        self.parts, self.named = [0], [0]
        self.with_main: set[int] = set()
        self.tools: set[int] = set()
        self.in_link = False

    @property
    def state(self) -> tuple[bool, int, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0, 0)

    def new_line(self) -> None:
        if self.lines[-1].words:
            self.lines.append(Line(0))
        self.lines[-1].region, self.lines[-1].part, self.lines[-1].named = self.state[1:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and tag in CLOSED_BY_NEXT.get(self.open[-1][0], ()):
            self.open.pop()
        left_out, region, part, named = self.state
        if tag not in VOID:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            left_out = left_out or tag in LEFT_OUT or (tag == "header" and not region)
            starts_named = not left_out and tag not in ("html", "body") and bool(LEFT_OUT_NAMES.search(names))
            if starts_named:
                self.named.append(named)
                named = len(self.named) - 1
                if region and not LEFT_OUT_NAMES.search(TOOL_NAMES.sub(" ", names)):
                    self.tools.add(named)
            if tag in REGIONS and not left_out:
                if not region:
                    self.regions += 1
                    region = self.regions
                if tag == "main":
                    self.with_main.add(named)
            if tag in PARTS and not left_out:
                self.parts.append(part)
                part = len(self.parts) - 1
            self.open.append((tag, left_out, region, part, named))
            if starts_named and tag not in BLOCKS:
                self.new_line()
        self.in_link = tag == "a" or (self.in_link and tag not in BLOCKS)
        if tag in BLOCKS:
            self.new_line()
        elif tag == "br":
            self.handle_data(" ")
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                named = self.state[3]
                del self.open[depth:]
                if named != self.state[3] and tag not in BLOCKS:
                    self.new_line()
                break
        if tag in BLOCKS:
            self.new_line()
        self.lines[-1].tags += 1

    def handle_data(self, data: str) -> None:
        if not self.state[0]:
            self.lines[-1].words.append(data)
            self.lines[-1].linked += len(data) * self.in_link


def within(parents: list[int], amounts: list[int]) -> list[int]:
    """Amounts of nested elements, each with those inside it."""
    total = list(amounts)
    for i in range(len(parents) - 1, 0, -1):
        total[parents[i]] += total[i]
    return total


def kept_names(parser: PageLines, lines: list[tuple[str, Line]]) -> set[int]:
    """0 and the named elements that wrap the page's content: the main element, or most of the text if no region is outside."""
    sizes, mains, regions = ([0] * len(parser.named) for _ in range(3))
    for text, line in lines:
        sizes[line.named] += len(text)
        regions[line.named] += line.region > 0
    for i in parser.with_main:
        mains[i] = 1
    own_regions, sizes, mains = regions, within(parser.named, sizes), within(parser.named, mains)
    kept, at = {0}, 0
    for i in range(1, len(parser.named)):
        if own_regions[at]:
            break
        if parser.named[i] == at and (mains[i] or 2 * sizes[i] > sizes[0]):
            kept.add(i)
            at = i
    tags = [0] * len(parser.named)
    for _, line in lines:
        tags[line.named] += line.tags
    tags = within(parser.named, tags)
    for i in sorted(parser.tools):
        if parser.named[i] in kept and sizes[i] * tags[0] >= PROSE * sizes[0] * tags[i]:
            kept.add(i)
    return kept


def page_lines(html: str) -> tuple[list[tuple[str, Line]], list[int]]:
    """Each line with text, white space as single spaces, and for each part of the page the one around it."""
    parser = PageLines()
    parser.feed(CUT_OFF.sub("", html))
    parser.close()
    joined = ((" ".join("".join(x.words).split()), x) for x in parser.lines)
    lines = [x for x in joined if x[0]]
    kept = kept_names(parser, lines)
    return [x for x in lines if x[1].named in kept], parser.parts


def smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Values averaged over their neighbours with Gaussian weights; at the ends over those there are."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    around = lambda x: np.convolve(x, weights)[reach:reach + len(x)]
    return around(values) / around(np.ones(len(values)))


def main_text(html: str | None) -> str:
    """The lines of a page's content regions, two line breaks between them; empty for null, empty or contentless pages."""
    lines, parts = page_lines(html or "")
    if not lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(1, line.tags) for text, line in lines]))
    content = ratio >= ratio.mean()
    regions = {line.region for (_, line), chosen in zip(lines, content) if chosen and line.region}
    if regions:
        plain = Counter()
        for text, line in lines:
            plain[line.region] += len(text) - 2 * line.linked
        regions |= {region for region, n in plain.items() if region and n > 0}
        return "\n\n".join(text for text, line in lines if line.region in regions)
    votes = [0] * len(parts)
    for (text, line), chosen in zip(lines, content):
        votes[line.part] += len(text) * bool(chosen)
    votes = within(parts, votes)
    innermost = max(i for i, v in enumerate(votes) if v >= NEARLY_ALL * votes[0])
    inside = [i == innermost for i in range(len(parts))]
    for i in range(innermost + 1, len(parts)):
        inside[i] = inside[parts[i]]
    return "\n\n".join(text for text, line in lines if inside[line.part])


@F.pandas_udf(StringType())
def extract_text(html: pd.Series) -> pd.Series:
    """``main_text`` of each page of a column."""
    return html.map(main_text)
