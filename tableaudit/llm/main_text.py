"""The main text of web pages, from text-to-tag ratios.

The standard library's HTML parser streams each page as events.  Block elements
cut the page into lines, each with its text, its number of tags and the share of
its text inside links.  A line's text-to-tag ratio is high in running text and low
in menus and boxes.  The ratios are smoothed with a Gaussian, so that a short
paragraph between long ones counts as text, and split into two clusters; lines of
the upper cluster select the content regions.  A region takes in the other lines
of its own section, such as its heading or a short last sentence.  An article or main
element is one section with all its tables and boxes.

Elements that are boilerplate by their name, role, id or class (menus, headers of
the page, footers, sidebars, notices, adverts, forms, comments) never count,
wherever they stand.  Forms, and words in an id, class or role, don't count on a
wrapper of the page's main content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SILENT = frozenset("""script style noscript template svg annotation annotation-xml iframe object canvas head select textarea
    button""".split())
BOILERPLATE = frozenset("nav header footer aside menu dialog fieldset".split())
SECTIONS = frozenset("body main article section div td".split())
CORE = frozenset(["main", "article"])
#: All other elements, and text, end a head whose end tag is left out.
METADATA = frozenset("base basefont bgsound link meta noscript script style template title".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp
    s samp small span strike strong sub sup time tt u var wbr math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot
    msub msup msubsup munder mover munderover mstyle mpadded mtable mtr mtd""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Closed by the start of any element listed for them.
CLOSED_BY = {"p": frozenset("""address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr
    main nav ol p pre section table ul""".split()),
             "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
             "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
             "option": frozenset(["option"])}
#: Words of id, class and role values that mark boilerplate.
MARKS = re.compile(
    r"(?:^|[^a-z])(?:nav|navbar|navigation|menu|menubar|breadcrumbs?|header|masthead|banner|footer|contentinfo"
    r"|sidebar|aside|complementary|widgets?|ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|cookies?"
    r"|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|form|search"
    r"|comments?|disqus|replies|respond|reviews?|share|sharing|social|related|recommended|more-?links|pagination"
    r"|pager|toolbar|copyright|legal|skip-?link|tags?)(?:$|[^a-z])", re.IGNORECASE)
#: Words that mark answers to a page, which can be longer than the page's own text.  A single review can be the page's text.
REPLIES = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|replies|respond|reviews)(?:$|[^a-z])", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
SPACES = re.compile(r"\s+")

#: Standard deviation, in lines, of the smoothing.
SIGMA = 1.0
#: Share of a page's text from which an element counts as a wrapper of the page.
MOST = 0.5


class _Lines(HTMLParser):
    """Collects the lines of a page outside boilerplate elements, as pieces of text by part.

    A part is an article, a main element or an element that its id, class or role marks as
    boilerplate.  Such a mark can be wrong ("has-sidebar" around the whole page), which shows
    only at the end of the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[int, str, bool]], int, int]] = []  # pieces (part, text, linked), tags, section
        self.parts: list[tuple[int, str]] = [(0, "page")]  # the part around it, and its kind
        self.open: list[tuple[str, bool, int, int]] = []  # element, whether its text is left out, its section, its part
        self.text: list[tuple[int, str, bool]] = []
        self.depths: defaultdict[str, list[int]] = defaultdict(list)  # where each element stands in ``open``
        self.tags = self.sections = self.in_link = self.in_core = 0

    def cut(self) -> None:
        if self.text or self.tags:
            self.found.append((self.text, self.tags, self.open[-1][2] if self.open else 0))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.cut()
        while self.open and (tag in CLOSED_BY.get(self.open[-1][0], ()) or self.open[-1][0] == "head" and tag not in METADATA):
            self.pop()
        if tag in VOID:
            return
        _, out, section, part = self.open[-1] if self.open else ("", False, 0, 0)
        if tag in SECTIONS and (tag in CORE or not self.in_core):
            self.sections += 1
            section = self.sections
        if not out:
            out = tag in SILENT or tag in BOILERPLATE
            marked = tag == "form"
            for name, value in attrs if tag not in ("html", "body") else ():
                value = value or ""
                if name in ("id", "class", "role"):
                    marked |= bool(MARKS.search(value))
                elif tag not in CORE:
                    out |= (name == "hidden" or name == "aria-hidden" and value == "true"
                            or name == "style" and bool(HIDDEN.search(value)))
            if tag == "main" or not out and (tag == "article" or marked):
                replies = any(name in ("id", "class") and REPLIES.search(value or "") for name, value in attrs)
                kind = tag if tag == "main" or tag == "article" and not marked else "other" if tag == "article" else (
                    "replies" if replies else "marked")
                self.parts.append((part, kind))
                part = len(self.parts) - 1
        self.in_link += tag == "a"
        self.in_core += tag in CORE
        self.depths[tag].append(len(self.open))
        self.open.append((tag, out, section, part))

    def pop(self) -> None:
        tag = self.open.pop()[0]
        self.depths[tag].pop()
        self.in_link -= tag == "a"
        self.in_core -= tag in CORE

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.cut()
        if not self.depths[tag]:
            return
        depth = self.depths[tag][-1]
        if tag in INLINE and any(self.depths[name] and self.depths[name][-1] > depth for name in SECTIONS):
            return
        while len(self.open) > depth:
            self.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.pop()
        if not (self.open and self.open[-1][1]):
            self.text.append((self.open[-1][3] if self.open else 0, data, self.in_link > 0))

    def left_out(self) -> list[bool]:
        """Whether each part is boilerplate: marked, or inside such a part.

        A mark doesn't count on an element around a main element, around the longest article or, on pages
        without either, around most of the text.
        """
        chars = [0] * len(self.parts)
        for pieces, _, _ in self.found:
            for part, text, _ in pieces:
                chars[part] += len(text.strip())
        for part in range(len(self.parts) - 1, 0, -1):
            chars[self.parts[part][0]] += chars[part]
        core = [i for i, (_, kind) in enumerate(self.parts) if kind == "main"]
        articles = [i for i, (_, kind) in enumerate(self.parts) if kind == "article"]
        core += [max(articles, key=chars.__getitem__)] if articles else []
        around = {0}
        for part in core:
            while part not in around:
                around.add(part)
                part = self.parts[part][0]
        out = [False]
        for i, (parent, kind) in enumerate(self.parts[1:], 1):
            most = not core and kind == "marked" and chars[i] > MOST * chars[0]
            out.append(out[parent] or kind in ("marked", "replies") and i not in around and not most)
        return out

    def lines(self) -> list[tuple[str, int, int, int]]:
        """(text, tags, linked characters, section) for every line; tags without text count for the next line."""
        out, lines, tags = self.left_out(), [], 0
        for pieces, more_tags, section in self.found:
            tags += more_tags
            kept = [(text, linked) for part, text, linked in pieces if not out[part]]
            text = SPACES.sub(" ", "".join(text for text, _ in kept)).strip()
            if text:
                lines.append((text, tags, sum(len(text.strip()) for text, linked in kept if linked), section))
                tags = 0
        return lines


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    reach = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weight


def two_clusters(values: np.ndarray) -> float:
    """The value between the means of a low and a high cluster (k-means with k = 2)."""
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        middle = (low + high) / 2
        upper = values > middle
        if not upper.any() or upper.all():
            return middle
        new = float(values[~upper].mean()), float(values[upper].mean())
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def main_text(html: str | None) -> str:
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    page.cut()
    lines = page.lines()
    if not lines:
        return ""
    chars = np.array([len(x[0]) for x in lines], dtype=float)
    tags = np.array([x[1] for x in lines], dtype=float)
    linked = np.minimum(np.array([x[2] for x in lines]) / chars, 1)
    section = np.array([x[3] for x in lines])
    prose = linked <= 0.5
    if not prose.any():
        return ""
    ratio = np.log1p(smooth(chars * (1 - linked) / np.maximum(tags, 1)))
    content = prose & (ratio >= min(two_clusters(ratio), ratio[prose].max()))
    content = prose & np.isin(section, section[content])
    return " ".join(lines[i][0] for i in np.flatnonzero(content))


def extract_main_text(html: Column) -> Column:
    """The main text of each page: character references decoded, white space inside a block made one space,
    blocks joined by one space.  Null, empty and text-free pages give an empty string."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(p.as_py()) for p in pages), pa.string())

    return extract(html)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """The given columns without the html, plus ``text`` and its length ``n_chars`` in characters.

    Each row gives one row, repeated rows and rows without an id too; columns of these two names are replaced.
    """
    rest = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    return (pages.select(*rest, extract_main_text(F.col(html)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
