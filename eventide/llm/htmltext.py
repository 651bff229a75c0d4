"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters outside links per block tag.
A node's sum adds up the densities of its children, so the element that holds an
article's paragraphs side by side has the largest one.  The lowest density on the way
from there to the body is the threshold that text beside that way must reach to count
as part of the article.  Where the page marks its article, all of that element counts.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>"[^"]*"|'[^']*'|[^>"'])*)> | <[!?/][^>]*>? | [^<]+ | <""", re.S | re.I | re.X)
MARKS = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
NAME_PART = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose content is not markup, up to their own end tag.
RAW = frozenset("script style textarea title iframe noscript noembed noframes template svg math".split())
UNWANTED = frozenset("nav footer aside form button select dialog head menu object video audio canvas".split()) | RAW
# Parts of class names, ids and roles that mark readers' comments, however long they are.
COMMENT_NAMES = frozenset("comment comments disqus respond replies reply".split())
# Parts that hint at something else than the article; an element with a long text that is most of the page's stays.
LONG_TEXT = 400   # characters outside links
UNWANTED_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended newsletter subscribe signup login search widget widgets toolbar pagination pager
    complementary contentinfo dialog""".split())
# An open element ends where one of these starts, without an end tag of its own.
CLOSED_BY = {"p": BLOCK - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
SCOPES = frozenset("table ul ol dl div article section main body".split())


SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
STAYS, HINTED, UNWANTED_PART = range(3)


def unwanted(tag: str, attributes: str) -> int:
    """Whether an element's name or attributes mark it as no part of an article, or only hint at it."""
    if tag in UNWANTED:
        return UNWANTED_PART
    if not attributes or tag in ("html", "body", "main"):
        return STAYS
    found = STAYS
    for name, value in MARKS.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return UNWANTED_PART
        if name in ("class", "id", "role"):
            parts = NAME_PART.findall(value)
            if not COMMENT_NAMES.isdisjoint(parts):
                return UNWANTED_PART
            if tag != "article" and not UNWANTED_NAMES.isdisjoint(parts):
                found = HINTED
    return found


class Page:
    """A page's elements in page order, with their texts; element 0 stands for the page itself."""

    def __init__(self, html: str):
        self.tags, self.parents, self.last, self.marks = ["html"], [0], [0], [STAYS]
        self.texts: list[tuple[int, str]] = []   # element and text; an empty text is a block's edge
        open_, at, lower = [0], 0, None
        while found := TOKEN.match(html, at):
            at = found.end()
            tag = found["tag"]
            if tag is None:
                if not (text := found[0]).startswith("<") or text == "<":
                    self.texts.append((open_[-1], unescape(text) if "&" in text else text))
                continue
            tag = tag.lower()
            if tag in BLOCK:
                self.texts.append((open_[-1], ""))
            elif tag in ("br", "td", "th"):
                self.texts.append((open_[-1], " "))
            if found["end"]:
                self._close(open_, tag)
                continue
            while self.tags[open_[-1]] != tag and self._ends(open_, tag):
                pass
            if tag in CLOSED_BY and tag == self.tags[open_[-1]] and tag in CLOSED_BY[tag]:
                self._pop(open_)
            number = len(self.tags)
            self.tags.append(tag)
            self.parents.append(open_[-1])
            self.last.append(number)
            is_banner = tag == "header" and not any(self.tags[n] in ("article", "main") for n in open_)
            self.marks.append(unwanted(tag, found["attributes"]) or (HINTED if is_banner else STAYS))
            if tag in RAW:
                lower = lower or html.lower()
                end = lower.find(f"</{tag}", at)
                at = len(html) if end < 0 else end
            if tag not in VOID and not SELF_CLOSED.search(found["attributes"]):
                open_.append(number)
        while len(open_) > 1:
            self._pop(open_)
        self.last[0] = len(self.tags) - 1

    def _pop(self, open_: list[int]) -> None:
        self.last[open_.pop()] = len(self.tags) - 1

    def _ends(self, open_: list[int], tag: str) -> bool:
        """Closes the nearest open element that the start of ``tag`` ends, if there is one."""
        for depth in range(len(open_) - 1, 0, -1):
            name = self.tags[open_[depth]]
            if tag in CLOSED_BY.get(name, ()):
                while len(open_) > depth:
                    self._pop(open_)
                return True
            if name in SCOPES:
                return False
        return False

    def _close(self, open_: list[int], tag: str) -> None:
        """Closes the nearest open element of that name and all within it; a stray end tag changes nothing."""
        for depth in range(len(open_) - 1, 0, -1):
            if self.tags[open_[depth]] == tag:
                while len(open_) > depth:
                    self._pop(open_)
                return

    def chosen(self) -> list[bool]:
        """Which elements belong to the article."""
        size = len(self.tags)
        holds_title = [t in ("h1", "main") for t in self.tags]
        for n in range(size - 1, 0, -1):
            holds_title[self.parents[n]] |= holds_title[n]
        in_link, gone = [False] * size, [False] * size
        for n in range(1, size):
            in_link[n] = self.tags[n] == "a" or in_link[self.parents[n]]
            gone[n] = gone[self.parents[n]] or self.marks[n] == UNWANTED_PART and (self.tags[n] in UNWANTED or not holds_title[n])
        text_in = [0] * size
        for n, text in self.texts:
            if text and not gone[n] and not in_link[n]:
                text_in[n] += len(text.strip())
        for n in range(size - 1, 0, -1):
            text_in[self.parents[n]] += text_in[n]
        # Of a hinted element with little text, such as a banner, only the page's title stays.
        dropped, title_only = gone[:], [False] * size
        for n in range(1, size):
            up = self.parents[n]
            limited = title_only[up] or self.marks[n] == HINTED and (text_in[n] < LONG_TEXT or 2 * text_in[n] <= text_in[0])
            dropped[n] = dropped[n] or dropped[up] or limited and not holds_title[n]
            title_only[n] = limited and self.tags[n] not in ("h1", "main")
        chars, tags, sums = [0] * size, [0] * size, [0.0] * size
        for n, text in self.texts:
            if text and not dropped[n] and not in_link[n]:
                length = len(text.strip())
                chars[n] += length
                sums[n] += length
        density = [0.0] * size
        for n in range(size - 1, -1, -1):
            if not dropped[n]:
                density[n] = chars[n] / max(1, tags[n])
                if n:
                    up = self.parents[n]
                    chars[up] += chars[n]
                    tags[up] += tags[n] + (self.tags[n] in BLOCK)
                    sums[up] += density[n]
        best = max(range(size), key=lambda n: (sums[n], -n))
        # A page's only article is marked even where the texts around it have the larger sum.
        for tag in ("main", "article"):
            only = [n for n in range(size) if self.tags[n] == tag and not dropped[n] and text_in[n]]
            if len(only) == 1 and 4 * text_in[only[0]] >= text_in[0] and not only[0] <= best <= self.last[only[0]]:
                best = only[0]
        way = [best]
        while way[-1]:
            way.append(self.parents[way[-1]])
        if marked := [n for n in way if self.tags[n] == "article"] or [n for n in way if self.tags[n] == "main"]:
            best = marked[-1]
            way = [best]   # nothing outside the marked article counts
        threshold = min(density[n] for n in way)
        inside = [False] * size
        for n in range(size):
            up = self.parents[n]
            inside[n] = not dropped[n] and (n == best or n > 0 and inside[up] and up not in way[1:]
                                            or n not in way and up in way[1:] and (density[n] >= threshold or self.tags[n] in HEADINGS))
        for n in way[1:]:
            inside[n] = True
        return inside


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty for NULL, empty or textless pages.

    Character references are decoded and white space within a block becomes one space.
    """
    if not html:
        return ""
    page = Page(html)
    inside, blocks, parts = page.chosen(), [], []
    for n, text in page.texts:
        if not text:
            blocks.append("".join(parts))
            parts = []
        elif inside[n]:
            parts.append(text)
    blocks.append("".join(parts))
    return "\n".join(line for block in blocks if (line := " ".join(block.split())))


def extract_text(html: Column) -> Column:
    """Column of :func:`main_text` values, computed over Arrow batches."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype="object"), "string")(html)
