"""Main text extraction from web pages using boosted trees over DOM node features.

The model predicts the log odds that each node contains main text. Classifying nodes independently could keep a
paragraph inside a dropped sidebar, or an empty section. Decoding instead finds the most likely selection in which
a node is kept only if its parent is, and an internal node only if at least one of its children is.
"""

from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridloom.llm.boosting import BoostedTrees, fit_boosted_trees
from gridloom.llm.columns import annotate, text_or_empty
from gridloom.llm.dom import Forest
from gridloom.llm.dom_features import TreeAggregator, node_features
from gridloom.llm.page_examples import generate_synthetic_pages
from gridloom.llm.sampling import sample_by_label

_N_SYNTHETIC_PAGES = 2000


def _fit(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    pages, main_texts = zip(("", ""), *examples)
    forest = Forest(pages)
    tree = TreeAggregator(forest)
    target_blocks = [
        {" ".join(line.split()) for line in text.splitlines()} - {""}
        for text in main_texts
    ]
    labels = (
        tree.below(
            [
                text in target_blocks[page]
                for text, page in zip(forest.texts, tree.pages)
            ]
        )
        > 0
    )
    features = node_features(forest, tree)
    has_text = features[:, 0] > 0
    return fit_boosted_trees(
        features[has_text], labels[has_text], n_trees=80, depth=6, subsample=0.25
    )


def fit_extractor(
    pages: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "main_text",
    max_training_rows: int = 2000
) -> BoostedTrees:
    """Fit an extractor on at most `max_training_rows` pages labelled with their main text, one block per line."""
    labelled_df = pages.select(
        text_or_empty(html_column), text_or_empty(text_column), lit(0)
    ).toDF("html", "text", "label")
    sample_df, _ = sample_by_label(labelled_df, "html", max_training_rows)
    return _fit(sample_df.select("html", "text").collect())


@cache
def starter_extractor() -> BoostedTrees:
    """Return the default model, fitted on synthetic `page_examples`, for use when no labelled pages are available."""
    return _fit(generate_synthetic_pages(_N_SYNTHETIC_PAGES))


def decode(parents: list[int], margins: list[float]) -> list[bool]:
    """Select the nodes that maximise the total margin under the tree constraints. Parents must precede children."""
    gains = list(margins)
    best_child = [-1] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] >= 0:
            gains[node] += min(gains[best_child[node]], 0.0)
        parent = parents[node]
        if parent != node:
            gains[parent] += max(gains[node], 0.0)
            if best_child[parent] < 0 or gains[node] >= gains[best_child[parent]]:
                best_child[parent] = node
    selected = [False] * len(parents)
    for node, parent in enumerate(parents):
        if parent == node:
            selected[node] = gains[node] > 0
        else:
            selected[node] = selected[parent] and (
                gains[node] > 0 or best_child[parent] == node
            )
    return selected


def extract_main_blocks(pages: list[str], model: BoostedTrees) -> list[list[str]]:
    """Return the main text blocks of each page in document order."""
    forest = Forest(pages)
    features = node_features(forest, TreeAggregator(forest))
    has_text = features[:, 0] > 0
    margins = np.full(len(features), -np.inf)
    margins[has_text] = model.margins(features[has_text])
    selected_texts = [
        text if selected else ""
        for text, selected in zip(
            forest.texts, decode(forest.parents, margins.tolist())
        )
    ]
    return [
        list(filter(None, selected_texts[root : forest.ends[root]]))
        for root in forest.roots
    ]


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees | None = None,
    *,
    html_column: str = "html",
    separator: str = "\n"
) -> DataFrame:
    """Append a `text` column with each page's article blocks, including the headline, joined by `separator`.

    Menus, headers, footers, sidebars, notices, ads, forms and comments are removed. Character references are
    decoded, and whitespace within a block is collapsed to single spaces. The model defaults to `starter_extractor`.

    The whole page is parsed, regardless of length, nesting depth or malformed markup. A null page, or one without
    main text, yields an empty string. All rows are preserved, including duplicates, and empty input produces empty
    output. An existing `text` column is overwritten.
    """
    model = model or starter_extractor()

    def extract_batch(batch: list[bytes]) -> dict:
        page_blocks = extract_main_blocks(
            [page.decode("utf-8-sig", "replace") for page in batch], model
        )
        return {"text": [separator.join(blocks) for blocks in page_blocks]}

    return annotate(pages, html_column, "text string", extract_batch)
