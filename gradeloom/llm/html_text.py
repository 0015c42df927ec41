"""Main text extraction from web pages using composite text density.

The metric comes from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011):
characters per tag, penalized by the proportion of link text. The article is the node whose children
have the highest density sum. The minimum density on the path from that node to the body is the
threshold for including additional article sections and link lists within the article.

Density alone misclassifies text-heavy ads and comments as content, so nodes that the markup
identifies as boilerplate are counted as link text and excluded from the output.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeloom.llm.batches import map_texts
from gradeloom.llm.page_tree import HEADING_TAGS, LINE_TAG, Node, parse_page

# Multiplier for the density sum of nodes that the markup suggests are the article: those inside an
# ``article`` or ``main`` element, enclosing the headline, or directly following it.
_LANDMARK_WEIGHT = 4

# To count as a continuation of the article, a container without a class must reach these fractions
# of the main section's text length and characters per tag, respectively.
_CONTINUATION_SHARE = 0.5
_CONTINUATION_GRANULARITY = 0.75

# Prose tags are treated as body text regardless of link density. Article tags also include those
# that can be part of an article but never its root.
_PROSE_TAGS = HEADING_TAGS | {
    LINE_TAG,
    "blockquote",
    "dd",
    "dt",
    "li",
    "p",
    "pre",
    "td",
    "th",
    "tr",
}
_ARTICLE_TAGS = _PROSE_TAGS - {"td"} | {
    "dl",
    "figure",
    "ol",
    "table",
    "tbody",
    "thead",
    "ul",
}


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of each page; null HTML gives an empty string.

    Rows are processed independently, so duplicates get identical results. Other columns are
    preserved, but an existing ``text`` column is overwritten.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", map_texts(F.col(html_col), lambda: extract, "STRING")
    )


def main_text(html: str) -> str:
    """Return a page's article text, one block per line, or an empty string if there is none.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Malformed markup is repaired, and there is no limit on page length or nesting depth. Density
    ties are broken by document order.
    """
    nodes = parse_page(html)
    _propagate_boilerplate(nodes)
    _aggregate_subtree_counts(nodes)
    lines = (
        node.pieces
        for node, selected in zip(nodes, _select_article_nodes(nodes))
        if selected
    )
    return "\n".join(
        filter(None, (" ".join("".join(pieces).split()) for pieces in lines))
    )


def composite_density(node: Node, body: Node) -> float:
    """Compute a node's characters per tag, penalized by its link density relative to the page."""
    if node.chars == node.link_chars:
        return 0.0
    n_tags = max(node.tags, 1)
    weighted_link_chars = node.chars / (node.chars - node.link_chars) * node.link_chars
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    log_base = math.log(weighted_link_chars + expected_link_chars + math.e)
    text_link_ratio = (
        (node.chars + 1) / max(node.link_chars, 1) * n_tags / max(node.links, 1)
    )
    return node.chars / n_tags * math.log(text_link_ratio, log_base)


def _propagate_boilerplate(nodes: list[Node]) -> None:
    """Propagate the boilerplate flag ``is_furniture`` to descendants, exempting article wrappers.

    A wrapper, such as ``<div class="with-sidebar">``, contains the ``main`` element, an article
    with the headline, or the headline and most of the page's non-link text.
    """
    plain_chars = [node.chars - node.link_chars for node in nodes]
    has_headline = [node.tag == "h1" for node in nodes]
    has_article = [node.tag == "main" for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        parent = nodes[idx].parent
        has_article[idx] |= has_headline[idx] and nodes[idx].tag == "article"
        plain_chars[parent] += plain_chars[idx]
        has_headline[parent] |= has_headline[idx]
        has_article[parent] |= has_article[idx]
    for idx, node in enumerate(nodes[1:], 1):
        has_main_text = (
            has_headline[idx]
            and node.tag != "header"
            and 2 * plain_chars[idx] > plain_chars[0]
        )
        is_boilerplate = node.is_furniture and not (has_article[idx] or has_main_text)
        node.is_furniture = is_boilerplate or nodes[node.parent].is_furniture


def _aggregate_subtree_counts(nodes: list[Node]) -> None:
    """Roll up character, tag and link counts so that each node includes its descendants."""
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        if node.is_furniture:
            node.link_chars = node.chars
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + (node.tag != LINE_TAG)
        parent.links += node.links


def _select_article_nodes(nodes: list[Node]) -> list[bool]:
    """Return a boolean mask of the nodes that belong to the article."""
    densities = [composite_density(node, nodes[0]) for node in nodes]
    headlines = _find_headlines(nodes)
    path = [_find_densest_node(nodes, densities, headlines)]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    threshold = min(densities[idx] for idx in path)
    articles = [idx for idx in path if nodes[idx].tag == "article"]
    root, *_ = articles or [idx for idx in path if nodes[idx].tag not in _ARTICLE_TAGS]
    child_on_path = (
        {} if articles else {nodes[idx].parent: idx for idx in path if idx <= root}
    )
    # The root's siblings from its headline onward also belong to the article, except containers.
    heading_idx = headlines.get(nodes[root].parent) or _find_preceding_heading(
        nodes, root
    )
    selected = [root == 0]
    for idx, node in enumerate(nodes[1:], 1):
        is_dense = densities[idx] > 0 and densities[idx] >= threshold
        is_link_list = node.tag not in _PROSE_TAGS and 2 * node.link_chars > node.chars
        if node.is_furniture or (is_link_list and not is_dense):
            include = False
        elif idx == root or selected[node.parent]:
            include = True
        elif (sibling := child_on_path.get(node.parent, idx)) != idx:
            is_content = idx == heading_idx or (
                idx > heading_idx and node.tag in _ARTICLE_TAGS
            )
            include = is_dense and _is_article_continuation(
                node, nodes[sibling], nodes[root]
            )
            include |= is_content and sibling == root and heading_idx < root
        else:
            include = False
        selected.append(include)
    return selected


def _find_headlines(nodes: list[Node]) -> dict[int, int]:
    """Map each node with a headline and other text to its first headline child or its wrapper."""
    headlines = {}
    for idx, node in enumerate(nodes):
        if node.tag == "h1" and node.chars > node.link_chars:
            while idx and nodes[nodes[idx].parent].chars == node.chars:
                idx = nodes[idx].parent
            headlines.setdefault(nodes[idx].parent, idx)
    return headlines


def _find_preceding_heading(nodes: list[Node], idx: int) -> int:
    """Return the index of the previous sibling if it is a heading, otherwise ``idx``."""
    siblings = [i for i in range(idx) if nodes[i].parent == nodes[idx].parent]
    return siblings[-1] if siblings and nodes[siblings[-1]].tag in HEADING_TAGS else idx


def _find_densest_node(
    nodes: list[Node], densities: list[float], headlines: dict[int, int]
) -> int:
    """Return the index of the node with the highest landmark-weighted sum of child densities."""
    sums = [0.0] * len(nodes)
    is_landmark = [
        node.in_article or idx in headlines for idx, node in enumerate(nodes)
    ]
    pending_headlines = dict(headlines)
    for idx, node in enumerate(nodes[1:], 1):
        sums[node.parent] += densities[idx]
        if densities[idx] and idx > pending_headlines.get(node.parent, idx):
            is_landmark[idx] = True
            if node.chars >= nodes[pending_headlines[node.parent]].chars:
                del pending_headlines[node.parent]
    scores = [total * _LANDMARK_WEIGHT**flag for total, flag in zip(sums, is_landmark)]
    return scores.index(max(scores))


def _is_article_continuation(node: Node, sibling: Node, article: Node) -> bool:
    """Check whether a container's markup matches that of the sibling containing the article.

    A match without a class is weak evidence, so the container must then be a ``section`` or have
    enough text and characters per tag relative to the article.
    """
    same_markup = (node.tag, node.style) == (
        sibling.tag,
        sibling.style,
    ) and node.tags > 0
    is_long = node.chars >= _CONTINUATION_SHARE * article.chars
    is_dense = (
        node.chars * article.tags
        >= _CONTINUATION_GRANULARITY * article.chars * node.tags
    )
    return same_markup and (
        bool(node.style) or node.tag == "section" or (is_long and is_dense)
    )
