"""Extract the main content of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Each DOM node gets a density score on that basis, and the node
with the highest sum of child densities contains the article. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tenorbook.llm.corpus import text_or_empty
from tenorbook.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Node, parse_page

# Tags, roles and class or id keywords that mark boilerplate around an article.
_BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
}
_BOILERPLATE_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "adverts",
    "alert",
    "alertdialog",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "dialog",
    "foot",
    "footer",
    "gdpr",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
    "toolbar",
    "widget",
}
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Modifier classes such as "has-sidebar" describe an element's features or topic rather than its role.
_MODIFIER_CLASS_RE = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_WHITESPACE_RE = re.compile(r"[\t-\r ]{2,}|[\t-\r]")

# Block tags used within body text. These are never selected as the article container.
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
# Blocks that have few characters per tag even when they are content.
_LISTING_TAGS = {"pre", "table"}

# A block in the article is a menu if it has at least this many links and they exceed this share of its characters.
_MENU_LINKS, _MENU_SHARE = 3, 0.8


def _has_paragraph(node: Node) -> bool:
    return any(
        child.tag == "p" and child.chars > child.link_chars for child in node.children
    )


def _is_menu(node: Node) -> bool:
    is_link_block = (
        node.tag in BLOCK_TAGS and node.tag != "p" and node.links >= _MENU_LINKS
    )
    return (
        is_link_block
        and node.link_chars > _MENU_SHARE * node.chars
        and not _has_paragraph(node)
    )


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    """Accumulate character, tag and link counts from the leaves to the root."""
    for node in reversed(nodes):
        node.has_title |= node.tag == "h1"
        node.has_main |= node.is_main
        if node.is_linked:
            node.link_chars = node.chars
        node.is_menu = _is_menu(node)
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.links += node.links + (node.tag == "a")
            parent.has_title |= node.has_title
            parent.has_main |= node.has_main


def _is_boilerplate(node: Node, root: Node) -> bool:
    """Return whether the element's markup identifies it as boilerplate.

    Wrappers around the main content are exempt, even if they are forms or have names like "sidebar-layout".
    Article headers are also exempt.
    """
    name_tokens = {
        token.lower()
        for token in _NAME_TOKEN_RE.findall(_MODIFIER_CLASS_RE.sub("", node.names))
    }
    markers = (name_tokens & _BOILERPLATE_KEYWORDS) | ({node.tag} & _BOILERPLATE_TAGS)
    if (
        not markers
        or node.has_main
        or (markers == {"header"} and (node.article or name_tokens & _ARTICLE_KEYWORDS))
    ):
        return False
    may_be_wrapper = node.has_title and (
        node.tag == "form" or node.tag not in _BOILERPLATE_TAGS
    )
    has_most_text = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
    return not (may_be_wrapper and (has_most_text or node.article is node))


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Flag boilerplate nodes and count their text as link text in all their ancestors."""
    for node in nodes[1:]:
        node.is_furniture = node.parent.is_furniture or (
            bool(node.tag) and _is_boilerplate(node, nodes[0])
        )
    for node in reversed(nodes):
        is_noise = node.is_furniture or node.is_linked
        node.link_chars = (
            node.chars if is_noise else sum(child.link_chars for child in node.children)
        )


def _composite_density(node: Node, root: Node) -> float:
    """Compute characters per tag, weighted to penalise the node's links given the page's overall link density."""
    if node.is_furniture or node.chars == node.link_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    noise = (
        node.chars / (node.chars - node.link_chars) * link_chars
        + root.link_chars / root.chars * node.chars
    )
    inverse_link_density = node.chars / link_chars * tags / max(node.links, 1)
    return node.chars / tags * math.log(inverse_link_density, math.log(noise + math.e))


def _score_nodes(nodes: list[Node]) -> None:
    """Set each node's density, its sum of child densities, and the container with the highest sum in its subtree."""
    for node in reversed(nodes):
        node.density = _composite_density(node, nodes[0])
        is_container = (
            node.tag in BLOCK_TAGS
            and node.tag not in _PROSE_TAGS
            and node.chars > node.link_chars
        )
        if is_container and (
            node.best is None or node.density_sum > node.best.density_sum
        ):
            node.best = node
        if parent := node.parent:
            parent.density_sum += node.density
            if node.best and (
                parent.best is None or node.best.density_sum >= parent.best.density_sum
            ):
                parent.best = node.best


def _find_best_subtree(nodes: list[Node]) -> Node | None:
    """Return the container with the highest density sum, limited to titled articles or main content if present."""
    titled_articles = [
        node for node in nodes if node.best and node.article is node and node.has_title
    ]
    scopes = titled_articles or [node for node in nodes if node.best and node.is_main]
    return max(
        (scope.best for scope in scopes),
        key=lambda node: node.density_sum,
        default=nodes[0].best,
    )


def _has_matching_markup(node: Node, best: Node) -> bool:
    """Return whether a sibling has the best subtree's tag and names. Unnamed generic containers never match."""
    return (node.tag, node.names) == (best.tag, best.names) and (
        bool(best.names) or best.tag in ("article", "section")
    )


def _find_dense_subtrees(root: Node, threshold: float) -> Iterator[Node]:
    """Yield the best container under each node, pruning branches that fall below the density threshold."""
    stack = [root]
    while stack:
        node = stack.pop()
        if node.best and node.density >= threshold:
            yield node.best
            stack += node.children


def _iter_content_nodes(wrapper: Node, best: Node, threshold: float) -> Iterator[Node]:
    """Yield the best subtree, titles and listings in a wrapper, plus any content that meets the density threshold."""
    stack = [wrapper]
    protected = set(best.path_to_root())
    while stack:
        container = stack.pop()
        is_content = container.density >= threshold or container.has_title
        for node in container.children:
            if node is best:
                yield node
            elif node.is_furniture or (node not in protected and _is_menu(node)):
                continue
            elif (
                node.tag not in _PROSE_TAGS
                and node.tag not in _LISTING_TAGS
                and (node.tag in BLOCK_TAGS or node.best)
            ):
                stack.append(node)
            elif (
                is_content
                or node.tag in _LISTING_TAGS
                or (node.tag in _PROSE_TAGS and node.density >= threshold)
            ):
                yield node


def _select_article_nodes(root: Node, best: Node) -> set[Node]:
    """Select the subtrees that make up the article.

    The threshold is the lowest density on the path from the body to the best subtree, or zero if the page has no
    links or boilerplate to distinguish the article from. Additional subtrees must meet it regardless of size, and
    must be within the article, main content or titled element that encloses the best subtree.
    """
    path = list(best.path_to_root())
    threshold = min(node.density for node in path) if root.link_chars else 0.0
    wrapper = best.article or next(
        (node for node in path[:-1] if node.is_main or node.has_title), None
    )
    selected = {
        best,
        *(
            _iter_content_nodes(wrapper, best, threshold)
            if wrapper
            else _find_dense_subtrees(root, threshold)
        ),
    }
    if best.parent:
        selected.update(
            node
            for node in best.parent.children
            if _has_matching_markup(node, best) and node.density >= threshold
        )
    articles = {node.article for node in selected if node.article}
    selected = (selected - articles).union(
        *(_iter_content_nodes(article, best, threshold) for article in articles)
    )
    return selected if best.article else selected.union(_find_adjacent_prose(path))


def _find_adjacent_prose(path: list[Node]) -> Iterator[Node]:
    """Yield titles and prose that share a wrapper with the best subtree, or the preceding heading at the top level."""
    branch = next((node for node in path[:-1] if node.parent.chars > node.chars), None)
    if branch is None or branch.is_main or branch.has_title:
        return
    siblings = [
        child for child in branch.parent.children if child.chars > child.link_chars
    ]
    if branch.parent.parent:
        yield from (
            child for child in siblings if child.tag in _PROSE_TAGS or child.has_title
        )
    else:
        yield from (
            prev
            for prev, node in zip(siblings, siblings[1:])
            if node is branch and prev.tag in HEADING_TAGS
        )


def _iter_text_blocks(root: Node, best: Node) -> Iterator[str]:
    """Yield the text blocks of the selected subtrees in document order, skipping boilerplate."""
    selected = _select_article_nodes(root, best)
    protected = set(best.path_to_root())
    stack: list[tuple[Node | None, bool]] = [(root, False)]
    fragments = []
    while stack:
        node, in_selection = stack.pop()
        if node is None or node.tag in BLOCK_TAGS:
            yield "".join(fragments)
            fragments = []
        if (
            node is None
            or node.is_furniture
            or (in_selection and node not in protected and _is_menu(node))
        ):
            continue
        in_selection = in_selection or node in selected
        if in_selection:
            fragments.append(node.text)
        if node.tag in BLOCK_TAGS:
            stack.append((None, False))
        stack += [(child, in_selection) for child in reversed(node.children)]


def extract_article_text(html: str) -> str:
    """Extract one page's article as newline-separated text blocks with normalised whitespace."""
    nodes = parse_page(html)
    _accumulate_subtree_counts(nodes)
    _mark_boilerplate(nodes)
    _score_nodes(nodes)
    best = _find_best_subtree(nodes)
    if best is None:
        return ""
    blocks = (
        _WHITESPACE_RE.sub(" ", block).strip()
        for block in _iter_text_blocks(nodes[0], best)
        if block
    )
    return "\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's article as ``text``, without markup, scripts, menus, adverts, forms, notices or comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` ends a block. Pages are parsed in full, however long, deeply nested or malformed. Density ties go to the
    first subtree. Null or empty HTML, or a page without an article, produces an empty string. Every row is returned,
    including duplicates. An existing ``text`` column is overwritten; other columns pass through. Empty input returns
    an empty DataFrame.
    """

    @arrow_udf("string")
    def extract_articles(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in html_batch], pa.string()
        )

    return pages.withColumn(
        "text", extract_articles(make_valid_utf8(text_or_empty(html_column)))
    )
