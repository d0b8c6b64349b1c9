"""Parse HTML into a tree of block elements and a list of text blocks. Accepts any string and runs in linear time."""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, void elements, and elements implicitly closed by a sibling's start tag.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | dict.fromkeys(
    HEADINGS, HEADINGS | {"p"}
)

# Tags, ARIA roles and class name keywords that indicate boilerplate rather than article content.
_CONTROL_TAGS = frozenset("audio button canvas label object select svg video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ad|advert|advertisement|banner|breadcrumb|comment|consent|cookie|footer"
    r"|header|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|share|sidebar|sponsored)s?(?![a-z])"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# No code point has this many digits, and Python raises an error when parsing integers with thousands of them.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{20,};?")
# As in browsers, elements nested deeper than this are flattened. Their text is preserved.
_MAX_DEPTH = 200


@dataclass(eq=False)
class Node:
    """A block element. Digits are stripped from `classes` and `anchor` (the id) because they vary by page."""

    tag: str
    classes: str
    anchor: str
    parent: "Node | None"
    is_furniture: bool = False
    seems_furniture: bool = False
    children: list["Node"] = field(default_factory=list)


class Block(NamedTuple):
    node: Node
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page. `nodes` starts with the root, and both lists are in document order."""

    nodes: list[Node]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_mute: bool
    is_link: bool


def parse(markup: str) -> Page:
    builder, pos = _PageBuilder(), 0
    for token in _MARKUP.finditer(markup):
        builder.add_text(markup[pos : token.start()])
        pos = token.end()
        if token["closes"]:
            builder.close(token["tag"].lower())
        elif token["tag"]:
            builder.open(token["tag"].lower(), token["attributes"].lower())
    builder.add_text(markup[pos:])
    builder.end_block()
    _propagate_boilerplate(builder.page.nodes)
    return builder.page


class _PageBuilder:
    def __init__(self):
        self.page = Page([Node("", "", "", None)], [])
        self._open = [_OpenElement("", self.page.nodes[0], False, False)]
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_mute:
            self._texts.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            )
            self._link_chars += len(self._texts[-1]) * self._open[-1].is_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.page.blocks.append(
                Block(self._open[-1].node, text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr" or tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _CLOSED_BY.get(self._open[-1].node.tag, ()):
                self.close(self._open[-1].node.tag)
        is_self_closing = tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS
        )
        if (
            is_self_closing
            or tag in ("html", "head", "body")
            or len(self._open) > _MAX_DEPTH
        ):
            return
        classes, element_id, is_boilerplate, is_likely_boilerplate = _classify_element(
            tag, attributes
        )
        _, node, skip_text, is_link = self._open[-1]
        if tag in _BLOCK_TAGS:
            child = Node(
                tag,
                classes,
                element_id,
                node,
                is_boilerplate,
                is_likely_boilerplate or skip_text,
            )
            node.children.append(child)
            self.page.nodes.append(child)
            self._open.append(_OpenElement(tag, child, False, is_link))
        else:
            skip_text = (
                skip_text
                or is_boilerplate
                or is_likely_boilerplate
                or tag in _CONTROL_TAGS
            )
            self._open.append(_OpenElement(tag, node, skip_text, is_link or tag == "a"))

    def close(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if tag in _BLOCK_TAGS:
                    self.end_block()
                del self._open[depth:]
                return
            if tag not in _BLOCK_TAGS and self._open[depth].tag in _BLOCK_TAGS:
                return


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool, bool]:
    """Return an element's classes, its id, and flags for definite and likely boilerplate."""
    if not attributes:
        return "", "", tag in _BOILERPLATE_TAGS, tag == "form"
    attrs = {name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
    classes, element_id = (
        re.sub(r"\d+", "", attrs.get(name, "")) for name in ("class", "id")
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        is_hidden or tag in _BOILERPLATE_TAGS or attrs.get("role") in _BOILERPLATE_ROLES
    )
    if tag in HEADINGS:
        return classes, "", is_boilerplate, False
    return (
        classes,
        element_id,
        is_boilerplate,
        tag == "form" or bool(_BOILERPLATE_NAME.search(f"{classes} {element_id}")),
    )


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate boilerplate flags to descendants, ignoring heuristic matches on `h1`, `main` and their ancestors."""
    content_ancestors, article_nodes = set(), set()
    for node in reversed(nodes):
        if node.tag in ("h1", "main") or node in content_ancestors:
            content_ancestors |= {node, node.parent}
    for node in nodes[1:]:
        if node.tag in ("article", "main") or node.parent in article_nodes:
            article_nodes.add(node)
        is_page_header = node.tag == "header" and node not in article_nodes
        is_likely_boilerplate = node.seems_furniture and node not in content_ancestors
        node.is_furniture |= (
            node.parent.is_furniture or is_page_header or is_likely_boilerplate
        )
