"""Parse HTML into leaf blocks of visible text, each annotated with features of its DOM path."""

from __future__ import annotations

import enum
import html
import re
import zlib
from collections import Counter
from typing import NamedTuple

NAME_SLOTS = 64


class Role(enum.IntFlag):
    """The semantic role of a page section, as indicated by its markup."""

    ARTICLE, MAIN, MENU, HEADER, FOOTER, SIDEBAR, NOTICE, ADVERT, FORM, COMMENTS = (
        1 << bit for bit in range(10)
    )


# The tags and attribute keywords (in class, id, role and itemprop) that indicate each role.
ROLE_MARKUP = {
    Role.ARTICLE: ("article", "article post entry story"),
    Role.MAIN: ("main", "main content"),
    Role.MENU: (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip",
    ),
    Role.HEADER: ("header", "header masthead topbar banner"),
    Role.FOOTER: ("footer", "footer foot contentinfo copyright colophon"),
    Role.SIDEBAR: (
        "aside",
        "sidebar side aside complementary widget related recommended share sharing social",
    ),
    Role.NOTICE: (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal dialog",
    ),
    Role.ADVERT: (
        "",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    ),
    Role.FORM: (
        "form fieldset button label",
        "form search newsletter subscribe login signup",
    ),
    Role.COMMENTS: ("", "comment comments reply replies respond discussion"),
}

# HTML tag categories.
_CONTAINER_TAGS = "article aside details dialog div fieldset footer form header main menu nav section td".split()
_TEXT_BLOCK_TAGS = """address blockquote button caption center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr label
    legend li ol p pre summary table tbody tfoot th thead tr ul""".split()
_BLOCK_TAGS = frozenset(_CONTAINER_TAGS + _TEXT_BLOCK_TAGS)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist noscript object select svg template video".split()
)
_VOID_AND_ROOT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

PATH_TAGS = ("other", "a", *_CONTAINER_TAGS, *_TEXT_BLOCK_TAGS)

_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(PATH_TAGS)}
_TAG_ROLES = {
    tag: role.value for role, (tags, _) in ROLE_MARKUP.items() for tag in tags.split()
}
_NAME_ROLES = {
    name: role.value
    for role, (_, names) in ROLE_MARKUP.items()
    for name in names.split()
}

# Possessive quantifiers and end-of-input fallbacks keep parsing linear-time, even on malformed HTML.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
      | <(script|style|title|textarea|iframe)(?=[\s>])(?![^<>]*/>) .*? (?:</\1\b[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


class Element(NamedTuple):
    """An open HTML element. ``roles``, ``tags`` and hashed ``names`` are bitsets accumulated along its DOM path."""

    tag: str = ""
    depth: int = 0
    container: int = 0
    roles: int = 0
    tags: int = 0
    block_tag: int = 0
    names: int = 0
    unseen: bool = False


class Block(NamedTuple):
    """A leaf text block in ``element``. ``fork`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    link_share: float
    element: Element
    fork: int


def parse_leaf_blocks(page: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _BlockParser()
    leading_text, *parts = _MARKUP.split(_OVERSIZED_CHAR_REF.sub("�", page))
    parser.text(leading_text)
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._path = [Element()]
        self._open_tags = Counter()
        self._containers = 0
        self._pieces: list[str] = []
        self._linked = self._fork = 0
        # The innermost element enclosing the current block's text, and the outermost visited since the last text node.
        self._around: Element | None = None
        self._outermost = self._path[0]

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self._pieces.append(" ")
        # Skip anchors without an href: they are not links and are often left unclosed.
        if (
            "href" in attributes.lower()
            if tag == "a"
            else tag not in _VOID_AND_ROOT_TAGS and not attributes.endswith("/")
        ):
            self._containers += 1
            self._path.append(
                _create_child_element(self._path[-1], tag, attributes, self._containers)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                continue

    def text(self, text: str) -> None:
        element = self._path[-1]
        if element.unseen:
            return
        text = html.unescape(text)
        self._pieces.append(text)
        if text and not text.isspace():
            if self._around is None:
                self._around, self._fork = element, self._outermost.depth
            elif self._outermost.depth < self._around.depth:
                self._around = self._outermost
            self._outermost = element
            self._linked += len(text) if self._open_tags["a"] else 0

    def end_block(self) -> None:
        if self._around is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(
                    text, min(self._linked / len(text), 1.0), self._around, self._fork
                )
            )
        self._pieces, self._linked, self._around = [], 0, None

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, and a list item or cell closes the previous one."""
        if self._open_tags["p"] and self._path[-1].tag not in _HIDDEN_TAGS:
            self.close("p")
        while self._path[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()

    def _pop(self) -> str:
        tag = self._path.pop().tag
        self._open_tags[tag] -= 1
        if self._path[-1].depth < self._outermost.depth:
            self._outermost = self._path[-1]
        return tag


def _create_child_element(
    parent: Element, tag: str, attributes: str, element_id: int
) -> Element:
    roles = _TAG_ROLES.get(tag, 0)
    name_bits = parent.names
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in map(str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", value))):
                roles |= _NAME_ROLES.get(word, 0)
                name_bits |= 1 << zlib.crc32(word.encode()) % NAME_SLOTS
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            is_hidden = True
    tag_bit = _TAG_BITS.get(tag, _TAG_BITS["other"])
    container_id = element_id if tag in _CONTAINER_TAGS else parent.container
    block_tag = tag_bit if tag in _BLOCK_TAGS else parent.block_tag
    roles |= _inherited_roles(parent.roles, tag)
    return Element(
        tag,
        parent.depth + 1,
        container_id,
        roles,
        parent.tags | tag_bit,
        block_tag,
        name_bits,
        is_hidden,
    )


def _inherited_roles(parent_roles: int, tag: str) -> int:
    """Return the roles ``tag`` inherits, dropping page wrapper roles from content and HEADER from article headlines."""
    if tag == "main":
        return 0
    if tag == "article":
        return parent_roles & ~Role.FORM.value
    if tag == "h1" and parent_roles & Role.ARTICLE.value:
        return parent_roles & ~Role.HEADER.value
    return parent_roles
