"""The main text of web pages, found by scoring the tree of their elements.

Each block of text gives points for its length and its commas, less the share
of it that is links, to the elements around it: all points to the nearest
one, half of them to the next, and so on.  The element with the most points is
the article, and neighbours that score well enough belong to it.  Menus, forms,
adverts and the like give no points and are left out wherever they stand.

Markup is read as browsers read it, so pages may lack end tags.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 5  # how many elements around a block get points
POINTS_OF_NEIGHBOUR = 0.2  # of the best element's points

# an attribute's value may hold ">" only within quotes; without a closing quote the tag ends at the next ">"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?"""
_MARKUP = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.DOTALL)
_MARKS = re.compile(r"""(?:^|[\s/"'])(class|id|role|style|aria-hidden|hidden|href)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

PLAIN = set("script style title textarea xmp iframe noembed noframes noscript".split())  # their content isn't markup
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("p pre li dt dd caption figcaption summary address legend".split())
BLOCKS = PARAGRAPHS | set(
    """html head body main article section div center header footer nav aside form fieldset blockquote figure details dialog
    ul ol dl menu table thead tbody tfoot tr td th button select optgroup option template svg canvas object audio video map""".split()
)
FORMS = {"form", "fieldset"}
LEFT_OUT = set("head nav footer aside dialog menu button select template svg canvas object audio video map".split())
# an open element of the first kind ends where one of the others starts
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
            "tr": {"tr", "tbody", "tfoot"}, "option": {"option", "optgroup"}, "head": {"body"}}
ENDING = set().union(*ENDED_BY.values())
LISTS = set("ul ol dl table menu select".split())

# Words in the class, id or role of elements that hold no part of an article.
OTHER_PARTS = set(
    """ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disclaimer disqus dialog footer gdpr hidden login masthead menu modal nav navbar navigation newsletter notice
    notices notification pagination pager popup promo promotion recommended related replies reply respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription tags toolbar widget""".split()
)
# Words that name the article or a page's whole layout, beside which "sidebar" and the like only describe it.
ARTICLE_PARTS = set("article body content entry main page post story text wrapper container layout has with".split())
STRONG = OTHER_PARTS - set("banner footer hidden masthead menu nav navbar navigation notice search sidebar tags widget".split())


def _is_other_part(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is hidden, and whether its names tell that it is no part of an article."""
    words: set[str] = set()
    for name, value in _MARKS.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _HIDDEN.search(value):
            return True, False
        if name in ("class", "id", "role"):
            words.update(w.lower() for w in _NAME_PARTS.findall(value))
    return False, tag not in ("html", "body", "main") and bool(words & (STRONG if words & ARTICLE_PARTS else OTHER_PARTS))


class _Page:
    """Elements and text blocks of a page, both in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.other, self.never = ["html"], [-1], [False], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of it in links
        self.heading = -1  # the first h1
        self._text: list[str] = []
        self._linked: list[str] = []
        self._in_link = False
        self._read(html)

    def _end_block(self, element: int) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((element, text, len(" ".join("".join(self._linked).split()))))
        self._text, self._linked, self._in_link = [], [], False

    def _add(self, text: str) -> None:
        self._text.append(text)
        if self._in_link:
            self._linked.append(text)

    def _read(self, html: str) -> None:
        stack, opened, at = [0], Counter(), 0

        def close(tag: str) -> None:
            self._end_block(stack[-1])
            while len(stack) > 1:
                last = self.tags[stack.pop()]
                opened[last] -= 1
                if last == tag:
                    return

        while at < len(html):
            found = _MARKUP.search(html, at)
            text = html[at : found.start() if found else len(html)]
            if text:
                self._add(unescape(text) if "&" in text else text)
            if not found:
                break
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                if tag == "a":
                    self._in_link = False
                elif tag in BLOCKS and opened[tag]:
                    close(tag)
                continue
            if tag in PLAIN:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            elif tag == "a":
                self._in_link = "href" in found[3].lower()
            elif tag == "br":
                self._add(" ")
            elif tag == "hr":
                self._end_block(stack[-1])
            elif tag in BLOCKS and tag != "html" and not (tag == "body" and opened["body"]):
                if opened["p"]:
                    close("p")
                if tag in HEADINGS and self.tags[stack[-1]] in HEADINGS:
                    close(self.tags[stack[-1]])
                while tag in ENDING:  # an item ends at the next one of the same list
                    inner = next((self.tags[i] for i in reversed(stack) if self.tags[i] in LISTS or tag in ENDED_BY.get(self.tags[i], ())), "")
                    if tag not in ENDED_BY.get(inner, ()):
                        break
                    close(inner)
                self._end_block(stack[-1])
                hidden, other = _is_other_part(tag, found[3]) if found[3] else (False, False)
                page_header = tag == "header" and not (opened["article"] or opened["main"])
                self.never.append(self.never[stack[-1]] or hidden or page_header or tag in LEFT_OUT)
                self.other.append(other or tag in FORMS)
                self.parents.append(stack[-1])
                self.tags.append(tag)
                stack.append(len(self.tags) - 1)
                opened[tag] += 1
                if tag == "h1" and self.heading < 0 and not self.never[-1]:
                    self.heading = len(self.tags) - 1
        self._end_block(stack[-1])


def _sum_up(page: _Page, values: list[float]) -> list[float]:
    """Each element's value with those of all elements in it."""
    total = values[:]
    for i in range(len(total) - 1, 0, -1):
        total[page.parents[i]] += total[i]
    return total


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one a line; white space in a block becomes one space."""
    page = _Page(html or "")
    n = len(page.tags)
    size, linked = [0.0] * n, [0.0] * n
    for element, text, links in page.blocks:
        if not page.never[element]:
            size[element] += len(text)
            linked[element] += links
    size, linked = _sum_up(page, size), _sum_up(page, linked)

    # A form or an oddly named element around the heading and most of the text is the page's frame.
    frame = set()
    above = page.heading
    while above > 0:
        above = page.parents[above]
        if size[above] - size[page.heading] > (size[0] - size[page.heading]) / 2:
            frame.add(above)
    out, has_parts = page.never[:], [False] * n
    for i in range(1, n):
        has_parts[page.parents[i]] = True
        menu = page.tags[i] in LISTS and linked[i] > 0.9 * size[i]
        out[i] = out[i] or out[page.parents[i]] or ((page.other[i] or menu) and i not in frame)

    blocks = [b for b in page.blocks if not out[b[0]]]
    points = [0.0] * n
    for element, text, links in blocks:
        tag = page.tags[element]
        score = len(text) / 100 + (0 if tag in HEADINGS else 1 + text.count(","))
        score *= 1 - links / len(text)
        paragraph = tag in PARAGRAPHS or (tag == "div" and not has_parts[element])
        above = page.parents[element] if paragraph else element
        for level in range(LEVELS):
            if above < 0:
                break
            points[above] += score / 2**level
            above = page.parents[above]
    points = [p * (1 - k / s) if s else 0.0 for p, s, k in zip(points, size, linked, strict=True)]
    best = max(range(n), key=points.__getitem__)

    kept, follows = [False] * n, False
    kept[best] = True
    for i in range(n - 1, 0, -1):  # backwards, as a heading belongs to what follows it
        if page.parents[i] != page.parents[best] or out[i]:
            continue
        if page.tags[i] in HEADINGS and i != best:
            kept[i] = follows
        else:
            loose = page.tags[i] in PARAGRAPHS and page.tags[best] not in ("article", "main") and linked[i] < 0.25 * size[i]
            kept[i] = follows = i == best or loose or points[i] >= POINTS_OF_NEIGHBOUR * points[best]
    for i in range(1, n):
        kept[i] = not out[i] and (kept[i] or kept[page.parents[i]])
    return "\n".join(text for element, text, _ in blocks if kept[element])


def page_text(html: Column) -> Column:
    """The main text of each page of a column of HTML; null and pages without text give an empty string.

    Every row is judged by itself, so repeated rows give repeated texts.
    """

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)
