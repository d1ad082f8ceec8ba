"""Main text of web pages by composite text density.

Every element gets the text density of its subtree: characters per tag, lowered where much of the text is link text.
The element whose children have the largest summed density holds the article; if that is a paragraph or lies in one, the
element around the paragraph does. The least density on the way from the body to it is the threshold for what else
belongs to the article; headings beside it belong to it too. Short passages miss that threshold, so markup may add to
what the densities choose, but only where they agree: an article or main element around it counts whole, and another
article element counts too, if it is at least half as dense as the chosen text or the threshold. Elements that name themselves as menus, notices, adverts, forms or comments are left out first, for in short
articles they can be the denser ones.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
NOT_TEXT = frozenset("head title script style noscript template svg math canvas iframe object audio video map nav header footer aside form button select textarea input menu dialog".split())
BLOCK = frozenset("address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Starting one of these ends an open element of the given names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"}}
SCOPE = frozenset("ul ol dl table select article section div body html main aside td th".split())
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscribe|signup|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|widget\w*|header|masthead|footer|copyright|social|share|sharing|related|recommended|"
    r"comments?|comment-\w+|disqus\w*|respond|replies|pagination|pager|toolbar|login|search\w*|skip-link)(?:$|[\s_-])", re.I)
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
#: A quote only starts a quoted value directly after "=".
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?>=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?/a-zA-Z][^>]*(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s=>/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
IN_HEAD = frozenset("head title meta link base basefont bgsound style script noscript template noframes".split())
AGREES = 0.5


class Element:
    __slots__ = ("tag", "parent", "parts", "left_out", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, left_out: bool = False):
        self.tag, self.parent, self.parts, self.left_out = tag, parent, [], left_out
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _names_itself_boilerplate(attributes: str) -> bool:
    if not attributes.strip(" /"):
        return False
    found = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "").lower()
    return hidden or found.get("role", "").lower() in _ROLES or any(_BOILERPLATE.search(found.get(a, "")) for a in ("class", "id"))


def parse(page: str) -> Element:
    """The element tree of a page; broken markup is mended the way browsers do in the common cases."""
    root = top = Element("html", None)
    open_tags: Counter[str] = Counter()  # elements between the root and ``top``, so that nothing is searched for in vain

    def leave(node: Element) -> None:
        """Close ``node`` and all that is open in it."""
        nonlocal top
        while top is not node.parent:
            open_tags[top.tag] -= 1
            top = top.parent

    def innermost(tags: set[str] | frozenset[str], stop: frozenset[str] = frozenset()) -> Element | None:
        """The innermost open element with one of ``tags``, unless one of ``stop`` lies in between."""
        node = top if any(open_tags[t] for t in tags) else root
        while node is not root and node.tag not in tags:
            if node.tag in stop:
                return None
            node = node.parent
        return None if node is root else node

    def text(part: str) -> None:
        if top.tag == "head" and part.strip():
            leave(top)
        top.parts.append(part)

    at, end = 0, len(page)
    while at < end:
        m = _TOKEN.search(page, at)
        if m is None:
            text(page[at:])
            break
        if m.start() > at:
            text(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if (node := innermost({tag})) is not None:
                leave(node)
            continue
        if tag == "html" and top is root:
            continue
        if tag not in IN_HEAD and (node := innermost({"head"})) is not None:  # its end tag may be missing
            leave(node)
        if tag in BLOCK and tag != "br" and (node := innermost({"p"}, SCOPE)) is not None:  # a block ends an open paragraph
            leave(node)
        while tag in ENDS and (node := innermost(ENDS[tag], SCOPE - ENDS[tag])) is not None:
            leave(node)
        node = Element(tag, top, tag in NOT_TEXT or (tag not in ("body", "article", "main") and _names_itself_boilerplate(m[3])))
        top.parts.append(node)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, at)
            if tag in ("textarea", "title"):
                node.parts.append(page[at:close.start() if close else end])
            at = close.end() if close else end
        elif tag not in VOID:
            top = node
            open_tags[tag] += 1
    return root


def _in_order(root: Element) -> list[Element]:
    """All elements that may hold text, parents first."""
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting.extend(p for p in reversed(node.parts) if isinstance(p, Element) and not p.left_out)
    return out


def _measure(nodes: list[Element]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            c, links, tags = node.chars, max(1, node.link_chars), max(1, node.tags)
            base = math.log(c / max(1, c - node.link_chars) * links + share * c + math.e)
            node.density = c / tags * math.log(max(1.0, c / links * tags / max(1, node.link_tags)) + 1) / math.log(base + math.e)
        if node.parent is not None:
            node.parent.total += node.density


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty if the page has none."""
    if not page:
        return ""
    nodes = _in_order(parse(page))
    _measure(nodes)
    best = max(nodes, key=lambda n: n.total)
    if not best.chars:
        best = nodes[0]
    path = []
    node = best
    while node is not None:
        path.append(node)
        node = node.parent
    least = min(n.density for n in path)
    paragraphs = [i for i, n in enumerate(path) if n.tag == "p" or n.tag in HEADINGS]
    if paragraphs:  # formatted words make a paragraph look dense, but it is a part of an article
        path = path[paragraphs[-1] + 1:]
    article = [n for n in path if n.tag in ("article", "main") and n.density >= AGREES * path[0].density]
    whole = article[-1] if article else path[0]
    above = set(path[path.index(whole) + 1:])
    titled = whole.parent if article else None  # a heading beside an article element is the article's, not the site's
    out, waiting = [], [(nodes[0], False)]
    while waiting:
        node, inside = waiting.pop()
        if isinstance(node, str):
            if inside:
                out.append(html.unescape(node))
            continue
        heading = node.tag in HEADINGS and (node.parent is titled or node.parent.tag not in ("html", "body"))
        another = node.tag == "article" and 2 * node.link_chars < node.chars and node.density >= AGREES * least
        inside = inside or node is whole or (node not in above and (node.density >= least or heading or another))
        around = " " if node.tag in BLOCK else ""
        out.append(around)
        if not node.left_out and (inside or node in above):
            waiting.append((around, inside))
            waiting.extend((p, inside) for p in reversed(node.parts))
    return " ".join("".join(out).split())


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) for every row of ``pages``.

    NULL and empty pages, and pages without text outside menus, notices and the like, have the empty text. Repeated rows
    stay. Pages are read whole. An empty table gives an empty result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                b = batch.slice(at, 500)
                texts = [main_text(page.as_py()) for page in b.column(2)]
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"), F.col(f"`{html_col}`").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
