"""Extract the main text of a single page by pruning its DOM with statistics from the site style tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from rankloom.llm.dom import PROSE_TAGS, Node, Page

# Controls how quickly a node's own style diversity outweighs its descendants in the composite importance.
_ATTENUATION = 0.9
# A node counts as template only if it appears on at least this fraction of the pages that contain the body node.
_TEMPLATE_SHARE_THRESHOLD = 0.2
# Gives text length a small weight even when no text varies, e.g. on a host whose pages are all duplicates.
_IMPORTANCE_FLOOR = 0.01
_LANDMARK_TAGS = ("article", "main")
_TABLE_PART_TAGS = ("thead", "tbody", "tfoot", "tr", "th", "td")


class SiteNode(NamedTuple):
    """A site style tree node. Both importance scores range from 0 (same on every page) to 1 (different on each)."""

    n_pages: int = 1
    n_styles: int = 1
    presentation: float = 1.0
    content: float = 1.0


def extract_page_text(
    page: Page, site_nodes: Mapping[int, SiteNode], min_importance: float
) -> str:
    """Return the text of the page's main subtree, excluding subtrees marked as boilerplate or of low importance."""
    node_stats = {node: site_nodes.get(node.path, SiteNode()) for node in page.nodes}
    marks, landmark_nodes = _collect_markup_hints(page)
    body = _find_body(page, node_stats, marks, landmark_nodes)
    headline = _find_headline(
        page, node_stats, marks, landmark_nodes, body, min_importance
    )
    if body is None:
        return " ".join(text for node, text in page.blocks if node is headline)

    headline_ancestors = set(_self_and_ancestors(headline))
    content_root = next(
        (
            node
            for node in _self_and_ancestors(body)
            if node in headline_ancestors or node.tag in _LANDMARK_TAGS
        ),
        None,
    )
    excluded = marks.keys() | _find_peripheral_branches(
        content_root or body, is_certain=content_root is not None
    )
    importance = _max_subtree_importance(page, node_stats, marks, body)
    # If the body itself repeats across pages, the style tree can't separate content from template within it.
    body_varies = importance[body] >= min_importance
    retained, body_nodes = set(_self_and_ancestors(body)), {body}
    for node in page.nodes:
        if node.parent in retained and node not in excluded:
            if node.parent in body_nodes:
                body_nodes.add(node)
            # Keep retained tables intact, even though their headers may be identical on every page.
            is_prose_or_table_part = (
                node.label in PROSE_TAGS or node.tag in _TABLE_PART_TAGS
            )
            if importance[node] >= min_importance or (
                node in body_nodes and (is_prose_or_table_part or not body_varies)
            ):
                retained.add(node)
    retained -= {
        node
        for node in _self_and_ancestors(body.parent)
        if node_stats[node].content < min_importance
    }
    retained -= set(_self_and_ancestors(content_root and content_root.parent))
    return " ".join(
        text for node, text in page.blocks if node in retained or node is headline
    )


def _find_peripheral_branches(content_root: Node, is_certain: bool) -> set[Node]:
    """Return the siblings of ``content_root`` and of its ancestors, except those that continue the article.

    A continuation is recognized by its identical structure. If no headline or landmark identifies the start of the
    article (``is_certain`` is false), preceding siblings are left to be filtered by importance alone.
    """

    def get_signature(node: Node) -> tuple[str, set[str]]:
        return node.label, {
            child.label
            for child in node.children
            if not child.is_flow and not child.mark
        }

    peripheral = set()
    for node in _self_and_ancestors(content_root):
        siblings = node.parent.children if node.parent else [node]
        signature, may_continue = get_signature(node), not is_certain or (
            node.label != node.tag and node.tag not in _LANDMARK_TAGS
        )
        candidates = siblings if is_certain else siblings[siblings.index(node) :]
        peripheral.update(
            other
            for other in candidates
            if other is not node
            and not (may_continue and get_signature(other) == signature)
        )
    return peripheral


def _self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _collect_markup_hints(page: Page) -> tuple[dict[Node, str], set[Node]]:
    """Return the effective mark of each marked node and its descendants, and the nodes of the main landmark subtree."""
    subtree_chars: Counter[Node] = Counter()
    h1_ancestors, landmark_path_nodes = set(), set()
    for node in reversed(page.nodes):
        subtree_chars[node] += node.n_chars
        subtree_chars[node.parent] += subtree_chars[node]
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
        if (
            node.tag == "main"
            or (node.tag == "article" and node in h1_ancestors)
            or node in landmark_path_nodes
        ):
            landmark_path_nodes.update((node, node.parent))

    marks: dict[Node, str] = {}
    for node in page.nodes:
        # A form or a class like "sidebar-layout" may wrap the content itself.
        text_fraction = subtree_chars[node] / max(subtree_chars[None], 1)
        holds_content = (
            text_fraction > 0.5
            if node in h1_ancestors
            else text_fraction > 0.9 and not landmark_path_nodes
        )
        is_content_wrapper = node in landmark_path_nodes or (
            node.mark == "furniture" and holds_content
        )
        inherited_mark = marks.get(node.parent)
        if inherited_mark not in (None, "header"):
            marks[node] = inherited_mark
        elif node.mark == "never" or (node.mark and not is_content_wrapper):
            marks[node] = node.mark
        elif inherited_mark:
            marks[node] = inherited_mark

    unmarked = [
        node for node in page.nodes if node in landmark_path_nodes and node not in marks
    ]
    landmark_nodes = set(
        [node for tag in _LANDMARK_TAGS for node in unmarked if node.tag == tag][:1]
    )
    for node in page.nodes:
        if node.parent in landmark_nodes:
            landmark_nodes.add(node)
    return marks, landmark_nodes


def _find_body(
    page: Page,
    node_stats: dict[Node, SiteNode],
    marks: dict[Node, str],
    landmark_nodes: set[Node],
) -> Node | None:
    """Return the container whose own prose has the most non-link characters, weighted by content importance."""
    scores: Counter[Node] = Counter()
    containers: dict[Node, Node] = {}
    for node in page.nodes:
        is_layout_cell = node.tag == "td" and len(node.children) > 1
        containers[node] = (
            containers[node.parent]
            if (node.is_flow or node.tag in PROSE_TAGS) and not is_layout_cell
            else node
        )
        if (
            node.n_chars
            and node not in marks
            and (node in landmark_nodes or not landmark_nodes)
        ):
            scores[containers[node]] += (node.n_chars - node.n_link_chars) * (
                node_stats[node].content + _IMPORTANCE_FLOOR
            )
    return max(scores, key=scores.get, default=None)


def _find_headline(
    page: Page,
    node_stats: dict[Node, SiteNode],
    marks: dict[Node, str],
    landmark_nodes: set[Node],
    body: Node | None,
    min_importance: float,
) -> Node | None:
    """Return the first page-specific (not site-wide) ``h1`` in the body, or else the last one before the body."""
    headline, body_nodes = None, set()
    for node in page.nodes:
        if node is body or node.parent in body_nodes:
            body_nodes.add(node)
        elif body_nodes:
            break
        if node.tag == "h1" and node.n_chars and marks.get(node) in (None, "header"):
            is_page_specific = node_stats[node].content >= min_importance and (
                node_stats[node].n_pages > 1 or node not in marks
            )
            if is_page_specific or node in landmark_nodes:
                headline = node
                if body_nodes:
                    break
    return headline


def _max_subtree_importance(
    page: Page, node_stats: dict[Node, SiteNode], marks: dict[Node, str], body: Node
) -> dict[Node, float]:
    """Return the maximum composite importance in each node's subtree.

    A node's composite importance combines its presentation importance with the character-weighted mean importance
    of its own content and its children. Link text scores zero, except in the body's prose.
    """
    body_flow_nodes = {body}
    for node in page.nodes:
        if node.parent in body_flow_nodes and node.is_flow:
            body_flow_nodes.add(node)
    min_template_pages = max(2, _TEMPLATE_SHARE_THRESHOLD * node_stats[body].n_pages)
    subtree_chars = Counter()
    weighted_sum = Counter()
    max_importance = Counter()
    for node in reversed(page.nodes):
        subtree_chars[node] += node.n_chars
        if node in marks or not subtree_chars[node]:
            continue
        stats = (
            node_stats[node]
            if node_stats[node].n_pages >= min_template_pages
            else SiteNode()
        )
        weighted_sum[node] += stats.content * (
            node.n_chars - (0 if node in body_flow_nodes else node.n_link_chars)
        )
        content_weight = _ATTENUATION**stats.n_styles if node.children else 1.0
        composite = (
            1 - content_weight
        ) * stats.presentation + content_weight * weighted_sum[node] / subtree_chars[
            node
        ]
        max_importance[node] = max(max_importance[node], composite)
        subtree_chars[node.parent] += subtree_chars[node]
        weighted_sum[node.parent] += composite * subtree_chars[node]
        max_importance[node.parent] = max(
            max_importance[node.parent], max_importance[node]
        )
    return max_importance
