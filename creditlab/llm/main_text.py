"""Extracts the main text of web pages from parser events.

A page becomes a list of lines, one per block of text. Each has a ratio of text to tags, smoothed
over its neighbours; lines above the page's threshold are content. A region is an article or main
part with all that is nested in it. The regions with content are the main text, or the whole body if
most of the content lies outside them; blocks named as something else, such as adverts and comments,
are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditlab.llm.batches import map_texts

# Elements without content of their own; they never stay open.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on in the line of text around them; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
# Elements that never hold main text. Forms don't either, unless one wraps most of the page.
ASIDE = frozenset(
    "head title script style noscript template nav footer aside button select textarea menu dialog iframe object "
    "svg canvas audio video".split()
)
REGIONS = frozenset(("article", "main"))
# Names in a class, id or role that mark menus, notices, adverts and comments, alone or with plain ones as in
# `site-footer`. Others, such as `no-sidebar` or `comments-open`, describe the page around them.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo "
    "promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PLAIN = frozenset(
    "area articles bar block bottom box buttons container content form global inner items links list main page posts primary "
    "secondary section site slot thread top unit wrap wrapper".split()
)
NAME_PARTS = re.compile(r"[a-z0-9]+")
# An element of these ends an open one of the same name.
SIBLINGS = frozenset("p li dt dd tr td th option".split())

# Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0


def is_marked(names: str) -> bool:
    """Whether one of the names, separated by white space, marks something other than main text."""
    for name in names.lower().split():
        parts = set(NAME_PARTS.findall(name))
        if parts & MARKS and parts <= MARKS | PLAIN:
            return True
    return False


class Line(NamedTuple):
    """A block of text. Regions are numbered from 1; 0 is outside of all."""

    text: str
    tags: int
    region: int
    out: bool  # left out by an element of its region, or outside of regions by any
    form: bool  # the same for a form
    wrapped: bool  # the whole region lies in an element that would be left out, or in a form


class Element(NamedTuple):
    """An open element, with what holds for the lines in it."""

    name: str
    region: int = 0
    out: bool = False
    form: bool = False
    wrapped: bool = False


class Lines(HTMLParser):
    """Collects a page's blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.names: Counter[str] = Counter()  # of the open elements
        self.regions = 0
        self.parts: list[str] = []
        self.tags = 0
        self.lines: list[Line] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections such as `<![if IE]>` are comments, as browsers take them; an open one runs to the end."""
        end = self.parse_bogus_comment(i)
        return len(self.rawdata) if end < 0 else end

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, region, out, form, wrapped = self.open[-1]
            self.lines.append(Line(text, self.tags, region, out, form, wrapped))
            self.tags = 0
        self.parts = []

    def close_from(self, at: int) -> None:
        self.names.subtract(element.name for element in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in SIBLINGS and self.names[tag]:
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].name == tag:
                    self.close_from(at)
                    break
                if self.open[at].name not in INLINE:
                    break
        _, region, out, form, wrapped = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        marked = tag not in ("html", "body") and is_marked(names)
        if tag in INLINE and marked and not out:
            self.end_line()
        if tag in REGIONS and not region:
            self.regions += 1
            region, out, form, wrapped = self.regions, False, False, out or form
        out = out or marked or tag in ASIDE or (tag == "header" and not region)
        self.open.append(Element(tag, region, out, form or tag == "form", wrapped))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        at = len(self.open)
        if self.names[tag]:
            at = next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].name == tag)
        if tag not in INLINE or (at < len(self.open) and self.open[-1].out != self.open[at - 1].out):
            self.end_line()
        self.tags += 1
        self.close_from(at)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)


def left_out(lines: list[Line]) -> np.ndarray:
    """Which lines are something other than main text by the elements around them.

    A form counts if most of the text is outside of forms. An element around a region counts if there are
    regions elsewhere, or more text outside of regions; otherwise it only wraps the page.
    """
    sizes = np.array([len(line.text) for line in lines])
    out, form, wrapped, inside = (
        np.array([getattr(line, name) for line in lines], bool) for name in ("out", "form", "wrapped", "region")
    )
    if sizes[form & ~out].sum() <= sizes[~form & ~out].sum():
        out |= form
    if (inside & ~wrapped & ~out).any() or sizes[wrapped & ~out].sum() <= sizes[~inside & ~out].sum():
        out |= wrapped
    return out


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean over neighbouring lines; the page's edges count as often as they are there."""
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    total = np.convolve(ratios, weights, "full")[3 : len(ratios) + 3]
    return total / np.convolve(np.ones(len(ratios)), weights, "full")[3 : len(ratios) + 3]


def main_text(html: str) -> str:
    """The page's main text, a line per block; empty if the page has none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    sizes = np.where(left_out(page.lines), 0.0, [len(line.text) for line in page.lines])
    ratios = smoothed(sizes / np.array([max(line.tags, 1) for line in page.lines]))
    content = (ratios >= ratios.std()) & (sizes > 0)
    if not content.any():
        return ""
    regions = np.array([line.region for line in page.lines])
    inside = regions > 0
    if sizes[content & inside].sum() > sizes[content & ~inside].sum():
        chosen = np.isin(regions, regions[content & inside]) & (sizes > 0)
    else:  # nothing marks where the text begins and ends, so content lines do
        at = np.flatnonzero(content)
        chosen = sizes > 0
        chosen[: at[0]] = chosen[at[-1] + 1 :] = False
    return "\n".join(line.text for line, keep in zip(page.lines, chosen) if keep)


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Per page: its key and `text`, its main text. Null and empty pages have an empty one."""
    return map_texts(pages, key, html, {"text": ("string", pa.string())}, lambda texts: [[main_text(x) for x in texts]])
