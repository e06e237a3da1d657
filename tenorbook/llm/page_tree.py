"""Parse HTML into a tree of visible nodes, recovering from malformed markup as browsers do."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tag categories: headings, block-level elements, void elements, and elements not rendered as text.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | {
    "address",
    "article",
    "aside",
    "blockquote",
    "body",
    "br",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "header",
    "hr",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "tbody",
    "td",
    "tfoot",
    "th",
    "thead",
    "tr",
    "ul",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_IGNORED_TAGS = {
    "audio",
    "canvas",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}

# For elements with implied end tags: start tag -> (open tags it closes, scope boundary tags that block the close).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits. Truncating to eight is safe: the code point is invalid either way.
_OVERLONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """An HTML element, or a text node if ``tag`` is empty. Statistics cover the node's entire subtree."""

    tag: str
    parent: Node | None
    text: str = ""
    names: str = ""
    """The element's class, id and role attributes, separated by spaces."""
    children: list[Node] = field(default_factory=list)
    article: Node | None = None
    """The nearest enclosing element, including this one, whose tag or role is ``article``."""
    is_main = has_main = has_title = is_unseen = is_linked = is_furniture = is_menu = (
        False
    )
    chars = link_chars = tags = links = 0
    density = density_sum = 0.0
    best = None

    def path_to_root(self) -> Iterator[Node]:
        """Yield this node, then its ancestors up to the root."""
        node = self
        while node:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = [self.nodes[0]]
        self._depths = defaultdict(list)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...] = ()
    ) -> None:
        depth = self._innermost(tags)
        if depth and depth > self._innermost(boundary_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _add(self, node: Node) -> None:
        node.is_linked |= node.parent.is_linked
        if not node.is_unseen:
            node.parent.children.append(node)
            self.nodes.append(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        parent, attributes = self._open[-1], dict(attrs)
        role = attributes.get("role")
        node = Node(tag, parent)
        # Inside code blocks, classes such as "comment" are only used for syntax highlighting.
        if not self._innermost(("pre", "code")):
            node.names = " ".join(
                filter(None, (attributes.get("class"), attributes.get("id"), role))
            )
        node.article = node if "article" in (tag, role) else parent.article
        node.is_main, node.is_linked = (
            "main" in (tag, role),
            tag == "a" and "href" in attributes,
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
            attributes.get("style") or ""
        )
        node.is_unseen = bool(parent.is_unseen or tag in _IGNORED_TAGS or is_hidden)
        self._add(node)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        is_stray_inline = (
            tag not in BLOCK_TAGS
            and self._open[-1].tag == "p"
            and not self._open[-1].is_unseen
        )
        if tag == "a" or not is_stray_inline:
            self._close((tag,))

    def handle_data(self, data: str) -> None:
        node = Node("", self._open[-1], data)
        node.chars, node.is_unseen = len(data.strip()), node.parent.is_unseen
        self._add(node)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; ``HTMLParser`` fails on unknown marked sections."""
        return self.parse_bogus_comment(i, report)


def parse_page(html: str) -> list[Node]:
    """Parse HTML and return its visible nodes in document order (pre-order), starting with the body."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHARREF_RE.sub(r"&#\1", html.lstrip("\N{ZERO WIDTH NO-BREAK SPACE}"))
    )
    if not re.match(r"<[!?/a-zA-Z]", builder.rawdata):
        builder.close()
    return builder.nodes
