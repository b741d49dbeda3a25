"""Score the importance of a page's DOM subtrees using per-node statistics from the site style tree.

See Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). Template elements repeated
on every page have low entropy in both presentation and content, and therefore low importance.

Entropy cannot distinguish rotating ads or user comments from an article, and gives no signal on a single-page site.
The markup is therefore used as a prior: link text, boilerplate and anything outside a declared article score zero.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from stayledger.llm.html_roles import Role

# For a node with l styles, content importance has weight _ATTENUATION**l and presentation importance has the rest.
_ATTENUATION = 0.9
# A declared article is trusted if it contains the headline or more than this share of the non-boilerplate text.
_MIN_ARTICLE_SHARE = 0.25
# Baseline weight of text repeated across the site, used when locating a page's main text node.
_REPEATED_TEXT_WEIGHT = 0.1


class StyleNode(NamedTuple):
    """A DOM node of one page, with statistics aggregated over all pages of the site that contain it.

    ``presentation`` is the entropy of its ``styles``. ``content`` is one minus the entropy of its text blocks'
    distribution over those pages. Both range from 0 to 1. ``characters`` is the mean length of its own non-link text.
    """

    parent: int
    role: int
    styles: int
    presentation: float
    content: float
    characters: float


def flag_noisy_nodes(nodes: Sequence[StyleNode], threshold: float) -> list[bool]:
    """Flag the ``nodes`` of a page that belong to a noisy subtree. Parents must precede their children.

    A subtree is noisy if none of its nodes reaches ``threshold`` times the importance of the page's main text
    node. The relative threshold preserves articles on sites whose pages are mostly duplicates. Within a declared
    article, plain paragraphs, headings and table cells inherit their parent's flag.
    """
    boilerplate = _flag_boilerplate(nodes)
    in_article = _flag_article_nodes(nodes, boilerplate)
    eligible = in_article if any(in_article) else [not flag for flag in boilerplate]
    weights = [
        node.characters * is_eligible
        for node, is_eligible in zip(nodes, eligible, strict=True)
    ]
    main_text_idx = max(
        range(len(nodes)),
        key=lambda i: weights[i] * (nodes[i].content + _REPEATED_TEXT_WEIGHT),
    )
    max_importances = _max_subtree_importances(nodes, weights)
    noisy: list[bool] = []
    for i, node in enumerate(nodes):
        if node.role in (Role.PROSE, Role.HEADLINE) and in_article[node.parent]:
            noisy.append(noisy[node.parent])
        else:
            noisy.append(
                not eligible[i]
                or max_importances[i] < threshold * nodes[main_text_idx].content
            )
    return noisy


def _max_subtree_importances(
    nodes: Sequence[StyleNode], weights: list[float]
) -> list[float]:
    """Compute the maximum composite importance within each subtree, bottom-up."""
    totals = _sum_subtrees(nodes, weights)
    weighted = [
        node.content * weight for node, weight in zip(nodes, weights, strict=True)
    ]
    max_importances = [
        node.content * (weight > 0) for node, weight in zip(nodes, weights, strict=True)
    ]
    for i, node in reversed([*enumerate(nodes)]):
        share = _ATTENUATION**node.styles
        composite = (
            (1 - share) * node.presentation + share * weighted[i] / totals[i]
            if totals[i]
            else 0.0
        )
        max_importances[i] = max(max_importances[i], composite)
        if i:
            weighted[node.parent] += composite * totals[i]
            max_importances[node.parent] = max(
                max_importances[node.parent], max_importances[i]
            )
    return max_importances


def _flag_boilerplate(nodes: Sequence[StyleNode]) -> list[bool]:
    text_lengths = _sum_subtrees(nodes, (node.characters for node in nodes))
    headline_counts = _sum_subtrees(
        nodes, (node.role == Role.HEADLINE for node in nodes)
    )
    main_counts = _sum_subtrees(nodes, (node.role == Role.MAIN for node in nodes))
    in_content = _propagate_to_descendants(
        nodes, (node.role in (Role.ARTICLE, Role.MAIN) for node in nodes)
    )

    def is_boilerplate(i: int) -> bool:
        if nodes[i].role == Role.SUSPECT:
            wraps_page = (
                main_counts[i]
                or headline_counts[i]
                and text_lengths[i] > text_lengths[0] / 2
            )
            return not wraps_page
        return (
            nodes[i].role == Role.FURNITURE
            or nodes[i].role == Role.HEADER
            and not in_content[i]
        )

    return _propagate_to_descendants(nodes, map(is_boilerplate, range(len(nodes))))


def _flag_article_nodes(
    nodes: Sequence[StyleNode], boilerplate: list[bool]
) -> list[bool]:
    """Flag nodes in any trusted ``article`` (falling back to ``main``), adding the page headline if they lack one."""
    text_lengths = _sum_subtrees(
        nodes, (node.characters * (not boilerplate[i]) for i, node in enumerate(nodes))
    )
    is_headline = [
        node.role == Role.HEADLINE and not boilerplate[i]
        for i, node in enumerate(nodes)
    ]
    headline_counts = _sum_subtrees(nodes, is_headline)
    trusted = [
        bool(
            headline_counts[i] or text_lengths[i] > _MIN_ARTICLE_SHARE * text_lengths[0]
        )
        for i in range(len(nodes))
    ]
    for role in (Role.ARTICLE, Role.MAIN):
        roots = [node.role == role and trusted[i] for i, node in enumerate(nodes)]
        if any(roots):
            no_headline = not any(
                headline_counts[i] for i, root in enumerate(roots) if root
            )
            inside = _propagate_to_descendants(
                nodes,
                (
                    root or no_headline and is_headline[i]
                    for i, root in enumerate(roots)
                ),
            )
            return [inside[i] and not boilerplate[i] for i in range(len(nodes))]
    return [False] * len(nodes)


def _sum_subtrees(
    nodes: Sequence[StyleNode], node_values: Iterable[float]
) -> list[float]:
    sums = list(node_values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i].parent] += sums[i]
    return sums


def _propagate_to_descendants(
    nodes: Sequence[StyleNode], node_flags: Iterable[bool]
) -> list[bool]:
    flags = list(node_flags)
    for i in range(1, len(nodes)):
        flags[i] = flags[i] or flags[nodes[i].parent]
    return flags
