"""The main text of web pages by composite text density.

A node of the page's tree is dense if it has much text for each tag and little of it in links.
Paragraphs stand side by side in the node that holds them, so the sum of its children's densities
is the highest. That node may be only one section, so the whole article or main element around it is
kept. On the way from there to the body, the least density is the threshold for parts beside it to
count as content, and parts built like it count as well.

Parts that their tag or name sets apart (menus, adverts, notices, sidebars, forms, comments) are
taken out first, however long they are, unless the article is inside.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column

from trafficlens.llm.words import slices, text_udf

_RAW = "script|style|textarea|template|noscript|iframe|svg|title"
# What quotes hold is bounded, so that pages full of unclosed quotes are read in linear time.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|(?P<open>\Z))|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|(?P<open_raw>\Z))|<[!?][^>]*>"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>"']++|"[^"]{0,5000}+"|'[^']{0,5000}+'){0,200}+(?=>)|[^>]*+)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Blocks that a text is made of.
_FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table".split())
#: Parts of a page that never belong to the article, by tag.
_ASIDE = frozenset("head nav footer aside menu button select dialog".split())
#: Words in class, id or role of what readers wrote, of parts that stand beside an article, and of parts that do so
#: if they are short or mostly links; a longer one may be a section on that subject.
_REPLY_WORDS = frozenset("comment comments disqus replies respond".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent contentinfo cookie cookies copyright footer "
    "masthead menu nav navbar navigation newsletter notice notices paywall popup promo promoted sidebar signup slogan sponsor "
    "sponsored subscribe tagline toolbar".split())
_MAYBE_WORDS = frozenset("related share sharing social widget".split())
#: Names that say what an element has around or in it, not what it is.
_STATE = re.compile(r"(?<!\S)(?:no|has|with|without)[-_]\S+")
#: Characters of a short part; of a block of text that may be an article's, at least; and of a copyright line, at most.
_SHORT, _BLOCK, _LINE = 500, 50, 200
_COPYRIGHT = re.compile(r"(?:copyright\b|©|\(c\))", re.I)
#: Start tags that end an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: The whole page, which is open from start to end.
_WHOLE = frozenset(("html", "body"))
_SCOPES = frozenset("ul ol dl table article section div main body".split())


class _Node:
    """An element with its text pieces and children in page order, and counts over its subtree."""

    __slots__ = ("tag", "parts", "children", "chars", "tags", "link_chars", "link_tags", "density", "kind")

    def __init__(self, tag: str, kind: str = ""):
        self.tag, self.parts, self.kind, self.children = tag, [], kind, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _kind(tag: str, rest: str) -> str:
    """What an element's names say it is: ``replies``, ``form``, ``aside``, ``maybe`` one, or nothing of these."""
    if "=" not in rest:
        return "form" if tag == "form" else ""
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(rest)).lower()
    words = set(re.split(r"[^a-z]+", _STATE.sub("", names)))
    return ("replies" if words & _REPLY_WORDS else "form" if tag == "form" else "aside" if words & _ASIDE_WORDS
            else "maybe" if words & _MAYBE_WORDS else "")


class _Open:
    """The open elements. How many there are of each tag is known, within the innermost scope and over all."""

    def __init__(self, root: _Node):
        self.stack, self.scopes, self.all = [root], [defaultdict(int)], defaultdict(int)

    def push(self, node: _Node) -> None:
        self.stack.append(node)
        self.all[node.tag] += 1
        if node.tag in _SCOPES:
            self.scopes.append(defaultdict(int))
        self.scopes[-1][node.tag] += 1

    def pop_to(self, tags: set[str]) -> None:
        """Close elements up to the innermost one with one of these tags."""
        tag = ""
        while tag not in tags:
            tag = self.stack.pop().tag
            self.all[tag] -= 1
            self.scopes[-1][tag] -= 1
            if tag in _SCOPES:
                self.scopes.pop()

    def close(self, tag: str) -> None:
        """An end tag; it doesn't reach out of the innermost scope, unless it ends one."""
        if (self.all[tag] if tag in _SCOPES else self.scopes[-1][tag]) > 0:
            self.pop_to({tag})

    def make_room(self, tag: str) -> None:
        """Close what a start tag ends without saying so."""
        ends = _ENDS.get(tag, frozenset()) | (frozenset() if tag in _INLINE or tag == "br" else {"p"})
        while any(self.scopes[-1][t] > 0 for t in ends):
            self.pop_to(ends)


def parse(html: str) -> _Node:
    """The page's tree without the tags that never belong to an article; broken markup is closed as it can be."""
    root, at = _Node("body"), 0
    now, open_end = _Open(root), False
    for token in _TOKEN.finditer(html, 0, html.rfind(">") + 1):
        if token.start() > at:
            now.stack[-1].parts.append(unescape(html[at:token.start()]))
        at, open_end = token.end(), token["open"] is not None or token["open_raw"] is not None
        tag = (token["tag"] or "").lower()
        if token["end"]:
            if tag not in _WHOLE:
                now.close(tag)
        elif tag:
            now.make_room(tag)
            if tag not in _WHOLE:
                node = _Node(tag, _kind(tag, token["rest"]))
                # What an aside holds goes into a node that isn't in the tree.
                if tag not in _ASIDE and (tag != "header" or now.all["article"] + now.all["main"]):
                    now.stack[-1].parts.append(node)
                if tag not in _VOID:
                    now.push(node)
    if not open_end:
        now.stack[-1].parts.append(unescape(html[at:]))
    return root


def _in_order(root: _Node) -> list[_Node]:
    """All nodes, parents before their children, which are looked up anew."""
    nodes = [root]
    for node in nodes:
        node.children = [p for p in node.parts if isinstance(p, _Node)]
        nodes += node.children
    return nodes


def _measure(nodes: list[_Node]) -> None:
    """Count text, tags and links below each node, then work out its density."""
    for node in reversed(nodes):
        chars = tags = link_chars = link_tags = 0
        for part in node.parts:
            if isinstance(part, str):
                chars += len(part.strip())
            else:
                chars += part.chars
                tags += part.tags + 1
                link_chars += part.link_chars
                link_tags += part.link_tags
        link = node.tag == "a"
        node.chars, node.tags = chars, tags
        node.link_chars, node.link_tags = chars if link else link_chars, link_tags + link
    body = nodes[0]
    for node in nodes:
        if node.chars:
            chars, tags, links, link_tags = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
            base = log(chars / max(chars - node.link_chars, 1) * links + body.link_chars / body.chars * chars + e)
            node.density = chars / tags * max(log(chars / links * tags / link_tags), 0) / max(log(base), 0.1)


def _drop_asides(nodes: list[_Node]) -> bool:
    """Take parts whose names set them apart out of a measured tree, unless the article is inside; whether any was.

    The article is where an article or main element has a tenth of the text or more. Without one, it is outside the
    named parts, if there is a fair amount of text in blocks there; else it is in the largest of them.
    """
    body, named = nodes[0], set()
    for node in nodes[1:]:
        if node.kind and node.tag not in ("article", "main") and (
                node.kind != "maybe" or node.chars < _SHORT or 3 * node.link_chars > node.chars):
            named.add(id(node))
    if not named:
        return False
    parent = {id(c): n for n in nodes for c in n.children}
    article = max((n for n in nodes if n.tag in ("article", "main")), key=lambda n: n.chars, default=None)
    if article is not None and 10 * article.chars >= body.chars:
        while article is not body:
            named.discard(id(article))
            article = parent[id(article)]
    else:
        # Text in blocks that no named part holds, below each node.
        free: dict[int, int] = {}
        for node in reversed(nodes):
            children = node.children
            own = 0 if node.tag in _INLINE else node.chars - node.link_chars - sum(c.chars - c.link_chars for c in children if c.tag not in _INLINE)
            free[id(node)] = (own if own >= _BLOCK else 0) + sum(free[id(c)] for c in children if id(c) not in named)
        held, outside = [], free[id(body)]
        todo = [body]
        while True:
            while todo:
                node = todo.pop()
                if id(node) in named:
                    heappush(held, (-node.chars, id(node), node))
                else:
                    todo += node.children
            if not held or outside >= (1 if held[0][2].kind == "replies" else -held[0][0] / 5):
                break
            wrapper = heappop(held)[2]
            named.discard(id(wrapper))
            outside += free[id(wrapper)]
            todo = [*wrapper.children]
    for node in nodes:
        node.parts = [" " if id(p) in named else p for p in node.parts]
    return bool(named)


def _text(node: _Node, without: set[int] = frozenset()) -> str:
    """The text of a subtree, less the nodes in ``without``: blocks apart by a space, white space as one space."""
    out: list[str] = []
    todo: list = [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif id(part) in without:
            out.append(" ")
        else:
            edge = [] if part.tag in _INLINE else [" "]
            todo += [*edge, *reversed(part.parts), *edge]
    return " ".join("".join(out).split())


def _belongs(part: _Node, beside: _Node, threshold: float) -> bool:
    """Whether a part of the page beside one that leads to the densest text is content, too."""
    if 3 * part.link_chars > part.chars or not part.chars:
        return False
    if part.tag == "h1" or part.density >= threshold > 0:
        return True
    # Short sections have little density, but they are built like long ones.
    alike = 2 * part.chars * max(beside.tags, 1) >= beside.chars * max(part.tags, 1)
    return part.tag == beside.tag and (part.tag == "section" or (alike and part.tags > 0))


def _is_copyright(node: _Node) -> bool:
    return node.tag not in _INLINE and 0 < node.chars < _LINE and bool(_COPYRIGHT.match(_text(node)))


def main_text(html: str | None) -> str:
    """The article of a page; empty for null and for pages without text outside menus and the like."""
    nodes = _in_order(parse(html or ""))
    _measure(nodes)
    if _drop_asides(nodes):
        nodes = _in_order(nodes[0])
        _measure(nodes)
    body = nodes[0]
    if not body.chars:
        return ""
    parent = {id(c): n for n in nodes for c in n.children}
    sums = {id(n): sum(c.density for c in n.children) or n.density for n in nodes}
    path = [max(nodes, key=lambda n: sums[id(n)])]
    while id(path[-1]) in parent:
        path.append(parent[id(path[-1])])
    whole = max((k for k, n in enumerate(path) if n.tag in ("article", "main")), default=0)
    if path[whole] is body:
        # The text isn't in any part of its own, or in one with hardly more than a paragraph.
        parts = [c for c in body.children if c.tag not in _INLINE]
        densest = max(parts, key=lambda c: c.density, default=None)
        if densest is None or densest.tag in _FLOW or 2 * densest.chars < body.chars:
            return _text(body, {id(c) for c in parts if _is_copyright(c) or 2 * c.link_chars > c.chars and c.tag not in _FLOW})
        path = [densest, body]
        whole = 0
    path = path[whole:]
    threshold = min(n.density for n in path)
    chosen = {id(path[0])}
    for beside, around in zip(path, path[1:]):
        chosen |= {id(c) for c in around.children if c is not beside and _belongs(c, beside, threshold) and not _is_copyright(c)}
    return " ".join(t for n in _page_order(body, chosen) if (t := _text(n)))


def _page_order(root: _Node, chosen: set[int]) -> Iterator[_Node]:
    todo = [root]
    while todo:
        node = todo.pop()
        if id(node) in chosen:
            yield node
        else:
            todo += reversed(node.children)


def extract_text(html: Column) -> Column:
    """The main text of each whole page; empty for null."""

    @text_udf("string")
    def compute(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(h) for run in slices(pages) for h in run], pa.string())

    return compute(html)
