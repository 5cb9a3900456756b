"""A tolerant reader of HTML into block-level nodes."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: Elements whose content is never page text.
_HIDDEN = frozenset("script style template noscript textarea title select svg iframe annotation annotation-xml".split())
#: Elements of formulas, whose text belongs to the line around them; those of _CELLS stand apart from each other.
_FORMULA = frozenset("math maction merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms msqrt mstyle "
                     "msub msubsup msup mtable mtext munder munderover none semantics".split())
_CELLS = frozenset("br mspace mtd mtr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr br img input picture source object param canvas".split()) | _FORMULA | _CELLS
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same family when they start.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BLOCKS = ("address|article|aside|blockquote|body|center|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|"
           "section|table|tbody|td|th|thead|tr|ul")
#: Inside a drawing, menu or note to a formula: what may hold blocks, then a start tag of the same kind, an end tag, and a block-level tag.
_WITHIN = {tag: re.compile(rf"<!--.*?-->|<foreignobject\b(?:(?!</svg).)*?</foreignobject|(<{tag}(?=[\s/>])(?:[^>]*[^>/])?>)|(</{tag}(?=[\s/>]|\Z)[^>]*(?:>|\Z))|"
                           rf"(</?(?:{_BLOCKS})(?=[\s/>]))", re.I | re.S) for tag in ("svg", "select", "annotation", "annotation-xml")}
_SCOPES = frozenset("ul ol dl table article section div main body td th".split())


@dataclass
class Node:
    """A block-level element: `words` are the words of its class, id and role."""

    tag: str
    parent: int
    words: list[str]
    chars: int = 0
    link_chars: int = 0
    children: int = 0


@dataclass
class Page:
    """Nodes in page order, parents first, and the text blocks as (node, text)."""

    nodes: list[Node] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _names(attributes: str, marks: tuple[str, ...]) -> list[str]:
    words = [f"@{k}" for k in marks if k in re.sub(r"""=\s*(?:"[^"]*"|'[^']*')""", " ", attributes).split()]
    if "=" not in attributes:
        return words
    found = {m[1].lower(): next((g for g in m.groups()[1:] if g is not None), "") for m in _ATTRIBUTE.finditer(attributes)}
    text = " ".join(found.get(k, "") for k in ("class", "id", "role"))
    return words + re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", text).lower())


def _hidden_end(html: str, tag: str, at: int) -> int:
    """Where the content of a hidden element that starts at `at` ends; one of _WITHIN left open ends at the next block-level tag."""
    if tag not in _WITHIN:
        done = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.I).search(html, at)
        return done.end() if done else len(html)
    depth = 1
    for m in _WITHIN[tag].finditer(html, at):
        if m[3]:
            return m.start()
        depth += bool(m[1]) - bool(m[2])
        if not depth:
            return m.end()
    return len(html)


def read_page(html: str, marks: tuple[str, ...] = ()) -> Page:
    """Read a page, well-formed or not; `marks` are attributes to note as words `@name`."""
    page = Page([Node("#page", -1, [])])
    nodes, stack = page.nodes, [0]
    buffer: list[str] = []
    links = linked = 0
    at, end = 0, len(html)

    def flush() -> None:
        nonlocal linked
        if buffer:
            text = "".join(buffer)
            text = " ".join((unescape(text) if "&" in text else text).split())
            buffer.clear()
            if text:
                page.blocks.append((stack[-1], text))
                nodes[stack[-1]].chars += len(text)
                nodes[stack[-1]].link_chars += min(linked, len(text))
        linked = 0

    def close(names, stop=frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[i]].tag
            if tag in names:
                del stack[i:]
                return
            if tag in stop:
                return

    while at < end:
        m = _TAG.search(html, at)
        text = html[at:m.start() if m else end]
        if text:
            buffer.append(text)
            if links:
                linked += len(text)
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if tag in _HIDDEN:
            if not closing and not m[3].endswith("/"):
                at = _hidden_end(html, tag, at)
            continue
        if tag in _INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag in _CELLS:
                buffer.append(" ")
            continue
        flush()
        if closing:
            close({tag})
            continue
        close({"p"}, _SCOPES)
        if tag in _SIBLINGS:
            close(_SIBLINGS[tag], _SCOPES - {"td", "th"})
        nodes[stack[-1]].children += 1
        if tag not in _EMPTY:
            nodes.append(Node(tag, stack[-1], _names(m[3], marks)))
            stack.append(len(nodes) - 1)
    flush()
    return page
