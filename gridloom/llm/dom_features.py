"""Numeric features for each DOM node, derived from its text, flags, ancestors and siblings."""

import re

import numpy as np

from gridloom.llm.arrays import sizes_to_offsets
from gridloom.llm.dom import Forest, NodeFlag

# Patterns for notices and legal text, and for the headings and buttons of comment and related-content sections.
_NOTICE = re.compile(
    r"©|copyright|rights reserved|privacy|cookie|subscribe|newsletter|advertisement|sponsored|sign up"
)
_COMMENTS_OR_RELATED = re.compile(
    r"\b(?:comments?|repl(?:y|ies)|responses|related|kommentare?|commentaires?|comentarios?)\b"
)
_LONGEST_NOTICE, _LONGEST_HEADING = 400, 60


class TreeAggregator:
    """Vectorised sums over the descendants, ancestors, children and page of every node in a forest."""

    def __init__(self, forest: Forest):
        self.parents, self.ends, self.roots = map(
            np.array, (forest.parents, forest.ends, forest.roots)
        )
        self.nodes = np.arange(len(self.parents))
        self.pages = np.searchsorted(self.roots, self.nodes, "right") - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.parents, values * (self.parents != self.nodes), len(values)
        )

    def of_page(self, values: np.ndarray) -> np.ndarray:
        return self.below(values)[self.roots][self.pages]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the preceding nodes of the same page."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots][self.pages]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def node_features(forest: Forest, tree: TreeAggregator) -> np.ndarray:
    """Build a feature matrix with one row per node. The first column is the character count of the node's subtree."""
    flags = np.array(forest.marks)
    own_chars = np.array(list(map(len, forest.texts)))
    link_chars = np.array(forest.link_chars)
    punctuation_counts = np.array(
        [text.count(".") + text.count(",") for text in forest.texts]
    )
    subtree_chars = tree.below(own_chars)
    subtree_link_chars = tree.below(link_chars)
    n_blocks = tree.below(own_chars > 0)

    def has_flag(flag: NodeFlag) -> np.ndarray:
        return (flags & int(flag) > 0) & (subtree_chars > 0)

    def matches_pattern(pattern: re.Pattern, max_length: int) -> np.ndarray:
        return np.array(
            [
                0 < len(text) <= max_length and bool(pattern.search(text.lower()))
                for text in forest.texts
            ]
        )

    # A form, or a class such as "content-sidebar", is only a wrapper if it contains the headline or most of the text.
    in_boilerplate_tag = tree.above(has_flag(NodeFlag.FURNITURE)) > 0
    in_boilerplate_hint = (
        tree.above(has_flag(NodeFlag.FURNITURE_WORD | NodeFlag.FORM)) > 0
    )
    is_wrapper = (
        tree.below(has_flag(NodeFlag.HEADLINE | NodeFlag.MAIN) & ~in_boilerplate_tag)
        > 0
    )
    non_link_chars = (own_chars - link_chars) * ~in_boilerplate_tag
    is_wrapper |= has_flag(NodeFlag.CONTENT_WORD | NodeFlag.FORM) & (
        tree.below(non_link_chars) > 0.9 * tree.of_page(non_link_chars)
    )
    in_boilerplate = in_boilerplate_tag | (
        tree.above(has_flag(NodeFlag.FURNITURE_WORD | NodeFlag.FORM) & ~is_wrapper) > 0
    )
    in_header = tree.above(has_flag(NodeFlag.HEADER | NodeFlag.HEADER_WORD)) > 0
    in_content = ~in_boilerplate & ~in_header

    # A page's main container is the node whose children have the most non-link text outside boilerplate.
    prose_chars = (own_chars - link_chars) * in_content
    child_prose_chars = tree.of_children(prose_chars)
    main_container = (child_prose_chars > 0) & (
        child_prose_chars
        == np.maximum.reduceat(child_prose_chars, tree.roots)[tree.pages]
    )
    headlines = has_flag(NodeFlag.HEADLINE) & in_content
    regions = [
        has_flag(flag) & in_content
        for flag in (NodeFlag.ARTICLE, NodeFlag.MAIN, NodeFlag.CONTENT_WORD)
    ]
    first_article = regions[0] & (tree.before(regions[0]) == 0)
    regions += [first_article, main_container, tree.of_children(headlines) > 0]

    # Comments and teasers appear as repeated sibling subtrees, often under a heading that identifies them.
    notices = matches_pattern(_NOTICE, _LONGEST_NOTICE)
    comments_or_related = matches_pattern(_COMMENTS_OR_RELATED, _LONGEST_HEADING)
    is_multi_block = n_blocks > 1
    follows_prose = tree.before(prose_chars) > 0
    first_block = np.minimum(
        np.searchsorted(
            np.cumsum(own_chars > 0), sizes_to_offsets(own_chars > 0)[:-1], "right"
        ),
        len(own_chars) - 1,
    )
    linked_heading = has_flag(NodeFlag.HEADING) & (2 * link_chars > own_chars)
    listings = [
        is_multi_block & (tree.of_children(is_multi_block)[tree.parents] > 2),
        has_flag(NodeFlag.ARTICLE)
        & (tree.of_children(has_flag(NodeFlag.ARTICLE))[tree.parents] > 1),
        comments_or_related[first_block] & follows_prose,
        linked_heading[first_block] & is_multi_block,
        (tree.below(link_chars == np.maximum(own_chars, 1)) > 1)
        & (2 * tree.below(prose_chars) < tree.of_page(prose_chars)),
    ]

    link_density = _safe_ratio(subtree_link_chars, subtree_chars)
    n_children = tree.of_children(subtree_chars > 0)
    columns = [
        subtree_chars,
        _safe_ratio(subtree_chars, n_blocks),
        link_density,
        _safe_ratio(tree.below(punctuation_counts), subtree_chars),
        _safe_ratio(subtree_chars, tree.of_page(own_chars)),
        _safe_ratio(tree.below(prose_chars), tree.of_page(prose_chars)),
        _safe_ratio(tree.before(prose_chars), tree.of_page(prose_chars)),
        tree.above(np.ones(len(own_chars))),
        n_children,
        n_children[tree.parents],
        _safe_ratio(subtree_chars, subtree_chars[tree.parents]),
        link_density[tree.parents],
        _safe_ratio(tree.of_children(has_flag(NodeFlag.PARAGRAPH)), n_children)[
            tree.parents
        ],
        *(has_flag(flag) for flag in NodeFlag if flag != NodeFlag.INVISIBLE),
        *(
            in_boilerplate_tag,
            in_boilerplate_hint,
            in_boilerplate,
            in_header,
            is_wrapper,
        ),
        *(tree.above(listing) > 0 for listing in listings),
        _safe_ratio(tree.below(own_chars * notices), subtree_chars),
        tree.of_page(own_chars > 0) - tree.before(own_chars > 0) - n_blocks,
        tree.before(main_container) > 0,
        (tree.before(headlines) + tree.below(headlines) == 0)
        & (tree.of_page(headlines) > 0),
    ]
    for region in regions:
        in_region = tree.above(region) > 0
        contains_region = tree.below(region) > 0
        columns += [
            in_region,
            contains_region,
            (tree.of_page(region) > 0) & ~in_region & ~contains_region,
        ]
    return np.column_stack(columns).astype(np.float32)
