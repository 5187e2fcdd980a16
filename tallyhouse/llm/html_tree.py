"""Parse HTML, including malformed HTML, into text blocks and a well-nested element tree."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from tallyhouse.llm.wrappers import PROSE_TAGS, TEXT, Term, collapse_repeats

# Generic containers beyond this depth still split text blocks, but their text attaches to the enclosing element.
MAX_DEPTH = 100
# Depth limit for other elements. Deeper ones are flattened into siblings and inherit the boilerplate marker.
_TREE_DEPTH = 140

# Elements that never contain an article.
BOILERPLATE_TAGS = frozenset("aside button dialog footer label menu nav".split())
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog discussion disqus foot footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)

_LAYOUT_TAGS = BOILERPLATE_TAGS | {"header", "form"}
_CONTENT_TAGS = PROSE_TAGS | {"article", "main"}
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source span
    strike strong sub sup time tt u var wbr""".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param track".split()
)
# Open elements that each start tag implicitly closes. Any block element closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<opaque>script|style|title|textarea|noscript|template|select|(?:svg|iframe)(?![^<>]*/>))(?=[\s/>])
      .*?(?:</(?P=opaque)\s*>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


def parse(html: str | None) -> tuple[Term, list[str]]:
    """Parse HTML into a single-page wrapper and the whitespace-normalized text blocks that its slots index."""
    html = html or ""
    builder = _TreeBuilder()
    position = 0
    for token in _MARKUP.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        if token["slash"]:
            builder.close(token["tag"].lower())
        elif token["tag"]:
            builder.open(token["tag"].lower(), token["attributes"])
    builder.text(html[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    """An element on the parser stack. Text attaches to ``term``; child elements attach to ``holder`` at ``depth``."""

    tag: str
    term: Term
    holder: Term
    depth: int
    in_furniture: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self._root = Term("html")
        self._open = [_OpenElement("html", self._root, self._root, 0)]
        self._open_tags = Counter()
        self._blocks: list[str] = []
        self._pending: list[str] = []
        self._in_link, self._link_chars = False, 0

    def text(self, raw: str) -> None:
        self._pending.append(text := _decode_entities(raw))
        if self._in_link:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            return
        self._end_block()
        if tag in _NO_CONTENT_TAGS:
            return
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._pop()
        self._open.append(self._opened(tag, _build_node_name(tag, attributes)))
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            return
        self._end_block()
        if tag in PROSE_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> tuple[Term, list[str]]:
        self._end_block()
        while self._open:
            self._pop()
        terms = list(self._root.walk())
        h1_indices = {
            index
            for term in terms
            if term.name == "h1"
            for slot in term.walk()
            for index in slot.blocks
        }
        title_digest = self._digest(sorted(h1_indices))
        for term in terms:
            term.seen = 1
            if term.name == TEXT:
                term.digests, term.titles = [self._digest(term.blocks)], [title_digest]
        return self._root, self._blocks

    def _opened(self, tag: str, name: str) -> _OpenElement:
        parent = self._open[-1]
        is_boilerplate = tag in _LAYOUT_TAGS or name.endswith("!")
        if (
            len(self._open) >= MAX_DEPTH
            and not is_boilerplate
            and tag not in _CONTENT_TAGS
        ):
            return parent._replace(tag=tag)
        parent.holder.children.append(
            term := Term(name.removesuffix("!") + "!" if parent.in_furniture else name)
        )
        if parent.depth < _TREE_DEPTH:
            return _OpenElement(tag, term, term, parent.depth + 1)
        return _OpenElement(
            tag,
            term,
            parent.holder,
            parent.depth,
            parent.in_furniture or is_boilerplate,
        )

    def _digest(self, block_indices: list[int]) -> int:
        return zlib.crc32(
            "\n".join(self._blocks[index] for index in block_indices).encode()
        )

    def _end_block(self) -> None:
        if block := " ".join("".join(self._pending).split()):
            link_chars = min(self._link_chars, len(block))
            slot = Term(
                TEXT,
                chars=len(block),
                link_chars=link_chars,
                blocks=[len(self._blocks)],
            )
            self._open[-1].term.children.append(slot)
            self._blocks.append(block)
        self._pending, self._link_chars = [], 0

    def _pop(self) -> str:
        tag, term = self._open.pop()[:2]
        self._open_tags[tag] -= 1
        if len(term.children) > 1 and not (self._open and term is self._open[-1].term):
            term.children = collapse_repeats(term.children)
        return tag


def _decode_entities(raw: str) -> str:
    """Decode character references, replacing oversized numeric ones that could exceed Python's integer digit limit."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", raw))
        if "&" in raw
        else raw
    )


@lru_cache(maxsize=4096)
def _build_node_name(tag: str, attributes: str) -> str:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = {
        word.lower()
        for word in re.findall(
            "[A-Z]?[a-z]+[0-9a-z]*|[A-Z]+", re.sub(r"[0-9]+\b", "", labels)
        )
    }
    is_hidden = "hidden" in attrs or re.search(
        r"display\s*:\s*none", attrs.get("style", ""), re.IGNORECASE
    )
    # Ignore digits in labels, and labels on paragraphs and headings, because they usually vary between pages.
    label = (
        ""
        if tag in PROSE_TAGS
        else re.sub("[^a-z-]", "", next(iter(labels.lower().split()), ""))[:32]
    )
    return (
        tag
        + (f".{label}" if label else "")
        + ("!" if is_hidden or words & BOILERPLATE_WORDS else "")
    )
