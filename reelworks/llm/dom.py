"""Parse possibly malformed HTML into a tree of layout elements and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches a comment, a tag (groups: slash, name, attributes) or a declaration, to the end of input if unterminated.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
# Python raises an error when parsing an integer with thousands of digits.
OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")

# Elements that contain no body text. If one of the first four is unclosed, the rest of the page is skipped.
SKIPPED_TAGS = "script style title textarea noscript template iframe svg select button object".split()
END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in SKIPPED_TAGS
}
# Layout elements. Each becomes a node in the tree.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header main menu nav ol section
    table td th tr ul""".split()
)
# Elements that start a text block within their container. They become nodes only if they have a class, id or role.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
BREAK_TAGS = frozenset(["br", "hr", "body"])
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Boilerplate markers: KINDS for tags and ARIA roles, NAMES for classes and ids.
BOILERPLATE_KINDS = frozenset(
    "alert alertdialog aside banner complementary contentinfo dialog footer header menu nav navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header
    masthead menu nav navbar navigation newsletter notice popup promo related replies share sidebar social
    sponsor sponsored subscribe""".split()
)
# Prefixes of modifier classes, such as "has-sidebar", which describe an element rather than identify it.
QUALIFIERS = frozenset("category has no tag with without".split())


class Role(IntEnum):
    """An element's semantic role, inferred from markup alone."""

    UNKNOWN = 0
    ARTICLE = 1
    FORM = 2
    # The tag or ARIA role indicates an article, but a class or id indicates boilerplate.
    DISPUTED = 3
    FURNITURE = 4


@dataclass(slots=True)
class Node:
    """A layout element. ``key`` is a hash of its site and DOM path, so pages with the same template share keys."""

    key: int
    parent: int
    role: Role
    in_article: bool = False
    # Whether the element's own markup, not just an ancestor's, marks it as outside the main content.
    set_apart: bool = False
    link_chars: int = 0
    children: list[str] = field(default_factory=list)
    namesakes: dict[str, int] = field(default_factory=dict)

    @property
    def style(self) -> int:
        """The presentation style: a hash of the sequence of its children's tags and names."""
        return signed_hash(" ".join(self.children))


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a signed 64-bit hash that fits Spark's ``bigint``."""
    return xxh3_64_intdigest(text.encode(), seed % 2**64) - 2**63


class Page:
    """A parsed page: ``nodes`` in document order, root first, and ``blocks`` as (node index, text) pairs.

    Character references are decoded, and whitespace in each block is trimmed and collapsed to single spaces.
    """

    def __init__(self, html: str, site: int):
        self.nodes = [Node(site, -1, Role.UNKNOWN)]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._unclosed: set[str] = set()
        pos = 0
        while markup := MARKUP.search(html, pos):
            if pos < markup.start():
                self._text(html[pos : markup.start()])
            pos, (slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            is_block = tag in CONTAINER_TAGS or tag in FLOW_TAGS
            if is_block and slash:
                self._end(tag)
            elif is_block:
                self._start(tag, attributes)
            elif tag in BREAK_TAGS:
                self._end_block()
            elif tag == "a":
                self._in_link = not slash and "href" in attributes.lower()
            elif tag in END_TAG_PATTERNS and not slash and not attributes.endswith("/"):
                pos = self._skip(tag, html, pos)
        self._text(html[pos:])
        self._end_block()

    @property
    def layout(self) -> int:
        """A hash of the node keys, shared by pages with the same site and tree structure."""
        return signed_hash(str([node.key for node in self.nodes]))

    def _text(self, raw: str) -> None:
        self._pieces.append(
            unescape(OVERLONG_REFERENCE.sub("\ufffd", raw) if "&#" in raw else raw)
        )
        if self._in_link:
            self.nodes[self._open[-1][1]].link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1][1], text))
        self._pieces, self._in_link = [], False

    def _start(self, tag: str, attributes: str) -> None:
        self._end_block()
        while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        node_idx = self._open[-1][1]
        parent = self.nodes[node_idx]
        label, role = _classify_element(tag, attributes, parent.in_article)
        parent.children.append(label)
        if tag in CONTAINER_TAGS or label != tag:
            is_non_content = role >= Role.FORM
            # Roles are inherited, but some pages wrap all their content in a form or a "header".
            overrides_parent = role == Role.ARTICLE and (
                parent.role == Role.FORM or tag == "main"
            )
            if (parent.in_article or parent.role >= Role.FORM) and not overrides_parent:
                role = max(role, parent.role)
            ordinal = parent.namesakes[label] = parent.namesakes.get(label, 0) + 1
            in_article = (
                parent.in_article
                or role in (Role.ARTICLE, Role.DISPUTED)
                and tag != "main"
            )
            self.nodes.append(
                Node(
                    signed_hash(f"{label} {ordinal}", parent.key),
                    node_idx,
                    role,
                    in_article,
                    is_non_content,
                )
            )
            node_idx = len(self.nodes) - 1
        self._open.append((tag, node_idx))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self._end_block()
        if open_count := self._open_tags[tag]:
            while self._open_tags[tag] == open_count:
                self._pop()

    def _pop(self) -> None:
        self._open_tags[self._open.pop()[0]] -= 1

    def _skip(self, tag: str, html: str, pos: int) -> int:
        if tag not in self._unclosed and (
            end_tag := END_TAG_PATTERNS[tag].search(html, pos)
        ):
            return end_tag.end()
        self._unclosed.add(tag)
        return len(html) if tag in SKIPPED_TAGS[:4] else pos


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, Role]:
    """Return an element's label and uninherited role. Digits are stripped, since names like "post-17" vary by page."""
    attrs = {
        name: "".join(value) for name, *value in ATTRIBUTE.findall(attributes.lower())
    }
    classes = attrs.get("class", "").split()
    kinds = {tag, attrs.get("role")}
    names = [re.findall("[a-z]+", name) for name in (*classes, attrs.get("id", ""))]
    affixes = {
        token
        for name in names
        if name and name[0] not in QUALIFIERS
        for token in (name[0], name[-1])
    }
    boilerplate_markers = kinds & BOILERPLATE_KINDS | affixes & BOILERPLATE_NAMES
    if boilerplate_markers - ({"header"} if in_article else set()) or "hidden" in attrs:
        is_article = (
            kinds & {"article", "main"}
            and not kinds & BOILERPLATE_KINDS
            and "hidden" not in attrs
        )
        role = Role.DISPUTED if is_article else Role.FURNITURE
    else:
        role = (
            Role.FORM
            if "form" in kinds
            else Role.ARTICLE if kinds & {"article", "main"} else Role.UNKNOWN
        )
    name = re.sub(
        r"\d+",
        "",
        classes[0] if classes else attrs.get("id", "") * (tag in CONTAINER_TAGS),
    )
    return f"{tag}.{name}:{role.value}" if name or role else tag, role
