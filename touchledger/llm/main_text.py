"""Extract the main text from web pages.

Boosted trees predict the log odds that each DOM node contains main text, using its subtree's
density, attribute keywords, depth and siblings. Nodes are classified jointly: the decoder selects
the most likely set in which every selected node's parent is also selected.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.boosting import BoostedTrees
from touchledger.llm.documents import chunked_udf, sample_by_hash, text_or_empty
from touchledger.llm.dom import CUES, KINDS, DomForest
from touchledger.llm.page_layouts import generate_labelled_pages
from touchledger.workers import distribute_package

_UNKNOWN_LABEL = -1


def _sibling_features(
    parents: np.ndarray, kinds: np.ndarray, prose_len: np.ndarray
) -> list:
    """Compute features for each node's position, kind and text length relative to its siblings."""
    group_ids = parents + 1
    sizes = np.bincount(group_ids)
    order = np.argsort(group_ids, kind="stable")
    positions = np.empty_like(order)
    positions[order] = (
        np.arange(len(order)) - (np.cumsum(sizes) - sizes)[group_ids[order]]
    )
    max_prose_len = np.zeros(len(sizes), prose_len.dtype)
    np.maximum.at(max_prose_len, group_ids, prose_len)
    group_kind_ids = group_ids * len(KINDS) + kinds
    paragraph_counts = np.bincount(group_ids, kinds == KINDS["paragraph"])
    return [
        sizes[group_ids],
        positions,
        sizes[group_ids] - positions,
        np.bincount(group_kind_ids)[group_kind_ids] / sizes[group_ids],
        paragraph_counts[group_ids] / sizes[group_ids],
        prose_len / (max_prose_len[group_ids] + 1),
    ]


def node_features(forest: DomForest) -> np.ndarray:
    """Build the feature matrix, with one row per node."""
    subtree_sums = forest.subtree_sums
    kinds = forest["kind"]
    nodes = np.arange(len(forest))
    roots = forest.roots[forest.pages]
    parents = np.where(forest["parent"] < 0, nodes, forest["parent"])
    # A text node uses its own counts, but the tree position of its enclosing element.
    elements = np.where(kinds == KINDS["text"], parents, nodes)
    chars = subtree_sums(forest["chars"])
    link_chars = subtree_sums(forest["link_chars"])
    prose_len = chars - link_chars
    blocks = subtree_sums(kinds == KINDS["text"])
    titles = subtree_sums(kinds == KINDS["title"])
    content_cues = subtree_sums(forest["cues"] == CUES["content"])
    # Cues are less reliable on an element with a title and much of the page, such as a wrapper.
    suspects = forest["suspect"]
    trusted = (suspects == roots) | (titles[suspects] > 0) & (
        3 * prose_len[suspects] > prose_len[roots]
    )
    trusted_len = subtree_sums((forest["chars"] - forest["link_chars"]) * trusted)

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    start = sum_preceding(forest["chars"]) / (chars[roots] + 1)
    paragraph_len = np.bincount(
        parents, prose_len * (kinds == KINDS["paragraph"]), len(nodes)
    )
    subtree_features = [
        link_chars / (chars + 1),
        chars / (subtree_sums(forest["tags"]) + 1),
        chars / (blocks + 1),
        prose_len / (prose_len[roots] + 1e-9),
        trusted_len / (trusted_len[roots] + 1e-9),
        paragraph_len / (prose_len[roots] + 1),
        titles,
        content_cues > 0,
        kinds,
    ]
    sibling_features = _sibling_features(forest["parent"], kinds, prose_len)
    columns = [
        *(chars, blocks, subtree_sums(forest["stops"]) / (chars + 1), forest["depth"]),
        *(
            start,
            start + chars / (chars[roots] + 1),
            sum_preceding(kinds == KINDS["title"]),
        ),
        *(titles[roots], content_cues[roots] > 0, kinds[elements]),
        *subtree_features,
        *(column[parents[elements]] for column in subtree_features),
        *(column[parents[parents[elements]]] for column in subtree_features[3:]),
        *(column[elements] for column in sibling_features),
        *(column[suspects] for column in subtree_features[3:]),
        *(forest[name] * ~trusted > CUES["content"] for name in ("cues", "inherited")),
        *(forest[name] & CUES["content"] for name in ("cues", "inherited")),
        *(forest["cues"][suspects] * ~trusted & bit for bit in CUES.values()),
        forest["inherited"] & CUES["comments"],
        trusted,
    ]
    return np.stack(columns, axis=1, dtype=np.float32)


def decode(parents: np.ndarray, logits: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the logit sum, selecting no node without its parent."""
    parent_ids = parents.tolist()
    gains = [*logits.tolist(), 0.0]
    for node in reversed(range(len(parent_ids))):
        if gains[node] > 0:
            gains[parent_ids[node]] += gains[node]
    selected = [True] * len(gains)
    for node, parent in enumerate(parent_ids):
        selected[node] = gains[node] > 0 and selected[parent]
    return np.array(selected[:-1], bool)


def _labels_from_landmarks(forest: DomForest) -> np.ndarray:
    """Derive weak labels for nodes whose role is unambiguous from the page's markup.

    If a page's only ``article`` or ``main`` contains most of the text, its direct child headings
    and paragraphs are labelled main text. Nodes outside it are boilerplate unless they have a title.
    """
    subtree_sums = forest.subtree_sums
    kinds = forest["kind"]
    parents = forest["parent"]
    chars = subtree_sums(forest["chars"])
    roots = forest.roots[forest.pages]
    is_landmark = kinds == KINDS["landmark"]
    is_main = (
        is_landmark
        & (subtree_sums(is_landmark)[roots] == 1)
        & (2 * chars > chars[roots])
    )
    contains_main = subtree_sums(is_main) > 0
    in_main = np.maximum.accumulate(forest.ends * is_main) > np.arange(len(forest))
    is_prose = np.isin(
        kinds, [KINDS[name] for name in ("title", "heading", "paragraph")]
    )
    is_body = is_prose & is_main[parents] & (forest["cues"] == 0)
    is_body &= 2 * subtree_sums(forest["link_chars"]) < chars

    labels = np.full(len(forest), _UNKNOWN_LABEL)
    has_title = (subtree_sums(kinds == KINDS["title"]) > 0) | (
        kinds[parents] == KINDS["title"]
    )
    labels[contains_main[roots] & ~in_main & ~has_title] = 0
    labels[contains_main | is_body | (is_body[parents] & (kinds == KINDS["text"]))] = 1
    return labels


def train_extractor(
    labelled: Sequence[str], crawled: Sequence[str] = ()
) -> BoostedTrees:
    """Train the node classifier on ``labelled`` pages and on weak labels from ``crawled`` markup.

    In a labelled page, main text is anything inside an element with ``data-main``, excluding nested
    elements with ``data-main=no``.
    """
    labelled_forest = DomForest(labelled)
    crawled_forest = DomForest(crawled)
    has_main_text = (
        labelled_forest.subtree_sums(labelled_forest["mark"] * labelled_forest["chars"])
        > 0
    )
    labels = np.append(has_main_text, _labels_from_landmarks(crawled_forest))
    features = np.vstack(
        [node_features(labelled_forest), node_features(crawled_forest)]
    )
    return BoostedTrees.fit(
        features[labels != _UNKNOWN_LABEL], labels[labels != _UNKNOWN_LABEL]
    )


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 100_000,
    num_layouts: int = 2000,
) -> BoostedTrees:
    """Train on ``num_layouts`` synthetic pages and up to ``max_pages`` size-limited crawled pages."""
    html_df = pages.select(text_or_empty("html").alias("html"))
    small_pages = html_df.where(F.octet_length("html") <= max_page_bytes)
    crawled = [
        row.html
        for row in sample_by_hash(small_pages, max_pages, pages.count()).collect()
    ]
    return train_extractor(generate_labelled_pages(num_layouts), crawled)


def main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    """Extract the main text of each page."""
    forest = DomForest(pages.to_pylist())
    selected = decode(forest["parent"], model.logits(node_features(forest)))
    text_nodes = np.flatnonzero(selected & (forest["chars"] > 0))
    texts = [forest.texts[node] for node in text_nodes.tolist()]
    offsets = np.searchsorted(text_nodes, np.append(forest.roots, len(forest))).tolist()
    return pa.array(
        [" ".join(texts[start:end]) for start, end in pairwise(offsets)], pa.string()
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Character references are decoded, whitespace is collapsed, and the selected blocks are joined
    with spaces in document order. A null or empty page, or one without an article, yields an empty
    string. Only ``html`` is read, so duplicate rows get the same text and other columns may be null.
    """
    distribute_package(pages.sparkSession)
    extract_udf = chunked_udf(partial(main_texts, model=model), "string")
    return pages.withColumn("text", extract_udf(text_or_empty("html")))
