"""A lenient HTML parser that extracts the containers and text blocks needed for a style tree."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Tags grouped by layout role. All other tags are treated as inline.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol section table td ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th"
    " tr".split()
)
_BREAK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS | {"br", "hr"}
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_NON_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|template|iframe|select"
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BREAK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags and ARIA roles that declare boilerplate, and class or id keywords that suggest it.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer menu nav object svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup"
    " promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
PLAIN, SUGGESTED, DECLARED = range(3)

_TOKEN_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_NON_TEXT_TAG_PATTERN})(?![\w-]).*?(?:</\1[^>]*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    |[!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


@dataclass(slots=True)
class Node:
    """A container or a text block with a class. ``key`` is stable across pages of one template."""

    key: int
    parent: int
    mark: int = PLAIN
    in_article: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    # Child counts by signature (tag and classes), in order of first occurrence.
    style: dict[str, int] = field(default_factory=dict)


class Page:
    """A parsed page: ``nodes`` with parents first, and (node index, text) ``blocks`` in order.

    Unclosed tags, unmatched tags and truncated pages are handled roughly as in a browser.
    """

    def __init__(self, source: str | None):
        self.nodes = [Node(key=0, parent=0)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._n_open: Counter = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        parts = _TOKEN_PATTERN.split((source or "").removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in (2, 3, 4, 5))):
            if tag:
                tag = tag.lower()
                if self._pieces and tag in _BREAK_TAGS:
                    self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in _VOID_AND_ROOT_TAGS:
                    self._begin(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(html.unescape(text))
            self._linked += len(text) if self._n_open["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            node_index = self._open[-1][1]
            self.blocks.append((node_index, text))
            self.nodes[node_index].chars += len(text)
            self.nodes[node_index].link_chars += min(self._linked, len(text))
        self._pieces, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        signature, boilerplate_level = _get_element_signature(tag, attributes)
        if tag in _BREAK_TAGS:
            self._close_implied(tag)
        elif attributes[-2:] in _SELF_CLOSING_SUFFIXES:
            return
        _, node_index, skip_text = self._open[-1]
        if tag in _CONTAINER_TAGS or (
            tag in _TEXT_BLOCK_TAGS and (boilerplate_level or signature != tag)
        ):
            node_index = self._add_node(node_index, tag, signature, boilerplate_level)
        elif boilerplate_level and not self._n_open["code"] + self._n_open["pre"]:
            skip_text = True
        if tag in ("h1", "main"):
            self.nodes[node_index].has_title = True
        self._open.append((tag, node_index, skip_text))
        self._n_open[tag] += 1

    def _add_node(
        self, parent_index: int, tag: str, signature: str, boilerplate_level: int
    ) -> int:
        parent = self.nodes[parent_index]
        occurrence = parent.style[signature] = parent.style.get(signature, 0) + 1
        key = (
            xxhash.xxh64_intdigest(
                f"{signature} {occurrence * (tag in _CONTAINER_TAGS)}", parent.key
            )
            >> 1
        )
        if tag == "header" and not parent.in_article:
            boilerplate_level = DECLARED
        self.nodes.append(
            Node(
                key,
                parent_index,
                boilerplate_level,
                parent.in_article or tag in ("article", "main"),
            )
        )
        return len(self.nodes) - 1

    def _close_implied(self, tag: str) -> None:
        """Implicitly close open block elements that cannot contain ``tag``."""
        depth = len(self._open) - 1
        while depth > max(0, len(self._open) - 32):
            open_tag = self._open[depth][0]
            if tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self._close(open_tag)
            elif open_tag in _BREAK_TAGS:
                return
            depth -= 1

    def _close(self, tag: str) -> None:
        while self._n_open[tag]:
            open_tag = self._open[-1][0]
            if (
                open_tag in _BREAK_TAGS
                and tag not in _BREAK_TAGS
                and tag != "a"
                and not self._open[-1][2]
            ):
                return
            self._n_open[self._open.pop()[0]] -= 1
            if open_tag == tag:
                return


def _get_element_signature(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's signature (tag plus class and id words) and its boilerplate level."""
    if tag == "a" and attributes.count("=") < 2:
        attributes = ""
    return (
        _compute_element_signature
        if len(attributes) < 200
        else _compute_element_signature.__wrapped__
    )(tag, attributes)


@lru_cache(maxsize=8192)
def _compute_element_signature(tag: str, attributes: str) -> tuple[str, int]:
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    words = re.findall("[a-z]+", f"{values.get('class', '')} {values.get('id', '')}")
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or values.get("role") in _BOILERPLATE_ROLES
    ):
        boilerplate_level = DECLARED
    else:
        boilerplate_level = (
            SUGGESTED
            if tag == "form" or _BOILERPLATE_KEYWORDS.intersection(words)
            else PLAIN
        )
    return " ".join([tag, *words]), boilerplate_level
