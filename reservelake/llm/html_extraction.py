"""Extract the main text of web pages using a conditional random field (CRF) over block trees.

Each node is a *frame* (a wrapper around the article), *content*, or *boilerplate*. Learned
potentials couple each node's state to its parent's, so a short line in the article is kept while
a long one in a sidebar is dropped.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.llm import batches
from reservelake.llm.frames import with_struct_fields
from reservelake.llm.html_layouts import generate_layout_examples
from reservelake.llm.html_tree import (
    Node,
    extract_node_features,
    label_article_nodes,
    parse_blocks,
    compute_node_weights,
)
from reservelake.llm.tree_crf import Forest

FRAME, CONTENT, BOILERPLATE = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"
FIT_STEPS = 80
WEIGHT_DECAY = 0.05
# Pages above these limits are excluded from training but are still extracted normally.
MAX_EXAMPLE_NODES = 5000
MAX_EXAMPLE_DEPTH = 100
EXTRACT_TYPE = "text string, confidence double"
TREE_TYPE = """parents array<long>, depths array<long>, voices array<double>,
    features array<array<string>>, states array<long>"""


@dataclass(frozen=True)
class ContentModel:
    """Main-text extraction model holding each feature's index and table of potentials."""

    numbers: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, *, max_pages: int = 2000) -> "ContentModel":
        """Train on the ``html`` and ``main_text`` of up to ``max_pages`` pages, sampled by hash.

        A block is labelled as content if it matches a block of the main text. Rows with nulls are
        skipped, and a model trained on no pages extracts nothing. Executors parse and label the
        pages; only the trees, without text, are collected to the driver for training.
        """
        examples_df = labelled_df.select("html", "main_text").dropna()
        return cls._fit_trees(
            _sample_labelled_trees(examples_df, max_pages, _label_from_main_text)
        )

    @classmethod
    def fit_to_markup(cls, pages: DataFrame, *, max_pages: int = 200) -> "ContentModel":
        """Train without manual labels, using article markup and synthetic page layouts.

        Up to ``max_pages`` pages are sampled by hash and labelled with ``label_article_nodes``
        where possible. These supply corpus-specific class names, while the synthetic pages from
        ``html_layouts`` cover layouts without semantic markup.
        """
        corpus_trees = _sample_labelled_trees(
            pages.select("html"), max_pages, _label_from_article_tag
        )
        synthetic_trees = starmap(_label_from_main_text, generate_layout_examples())
        return cls._fit_trees(
            [
                *corpus_trees,
                *map(_mask_non_name_features, corpus_trees),
                *synthetic_trees,
            ]
        )

    @classmethod
    def _fit_trees(cls, labelled_trees: Iterable[dict]) -> "ContentModel":
        trees = list(labelled_trees) or [_label_from_main_text("", "")]
        feature_names = {
            name
            for tree in trees
            for node_features in tree["features"]
            for name in node_features
        }
        feature_indices = {
            name: index for index, name in enumerate(sorted(feature_names))
        }
        states = np.concatenate([tree["states"] for tree in trees])
        shape = (len(feature_indices), len(STATES), len(STATES))
        return cls(
            feature_indices,
            _build_forest(trees, feature_indices).fit(
                states, shape, FIT_STEPS, WEIGHT_DECAY
            ),
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` and a ``confidence`` score for each complete ``html`` document.

        The text consists of the blocks with content probability above 0.5, in document order and
        joined by blank lines. Character references are decoded and whitespace within a block is
        collapsed. Confidence is the mean probability of the predicted labels, weighted by
        character count. Null HTML is treated as empty and yields empty text with confidence 1.
        Duplicate rows get identical results.
        """
        extract_fn = partial(_extract_batch, self.numbers, self.weights)
        return with_struct_fields(
            pages, batches.map_texts(extract_fn, "html", EXTRACT_TYPE)
        )


def _extract_batch(
    numbers: dict[str, int], weights: np.ndarray, pages: pa.Array
) -> pa.Array:
    trees = [parse_blocks(page) for page in pages.to_pylist()]
    edge_marginals = _build_forest(
        list(map(_featurize_tree, trees)), numbers
    ).edge_marginals(weights)
    content_probs = iter(edge_marginals[:, :, CONTENT].sum(axis=1).tolist())
    texts, confidences = [], []
    for nodes in trees:
        blocks = [(node.text, p) for node, p in zip(nodes, content_probs) if node.text]
        texts.append(BLOCK_SEPARATOR.join(text for text, p in blocks if p > 0.5))
        expected_errors = sum(len(text) * min(p, 1 - p) for text, p in blocks)
        confidences.append(1 - expected_errors / max(nodes[0].chars, 1))
    return batches.to_struct_array(text=texts, confidence=confidences)


def _featurize_tree(nodes: list[Node]) -> dict[str, list]:
    return {
        "parents": [node.parent for node in nodes],
        "depths": [node.depth for node in nodes],
        "voices": compute_node_weights(nodes),
        "features": extract_node_features(nodes),
    }


def _build_forest(trees: list[dict], numbers: dict[str, int]) -> Forest:
    """Combine trees into a ``Forest`` with globally unique node indices."""
    parents, depths, node_weights = (
        np.concatenate([tree[key] for tree in trees])
        for key in ("parents", "depths", "voices")
    )
    sizes = np.array([len(tree["parents"]) for tree in trees])
    parents = np.where(
        parents < 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
    features = [
        tuple(node_features) for tree in trees for node_features in tree["features"]
    ]
    return Forest(parents, depths, node_weights, features, numbers)


def _sample_labelled_trees(
    df: DataFrame, max_rows: int, label_fn: Callable[..., dict | None]
) -> list[dict]:
    """Sample up to ``max_rows`` distinct rows and collect the trees built by ``label_fn``."""

    def label_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            labelled_trees = (label_fn(*row.values()) for row in batch.to_pylist())
            if trees := [
                tree
                for tree in labelled_trees
                if tree and _is_within_size_limits(tree["depths"])
            ]:
                yield pa.RecordBatch.from_pylist(trees)

    row_hash = F.xxhash64(*df.columns)
    candidates_df = df.filter(
        (row_hash / 2.0**64 + 0.5) * df.count() <= max_rows
    ).distinct()
    sample_df = (
        candidates_df.orderBy(row_hash)
        .limit(max_rows)
        .select(*map(batches.clean_text, df.columns))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    tree_rows = (
        sample_df.toDF(*df.columns)
        .repartition(num_partitions)
        .mapInArrow(label_partition, TREE_TYPE)
        .collect()
    )
    return [tree.asDict() for tree in sorted(tree_rows)]


def _is_within_size_limits(depths: list[int]) -> bool:
    return len(depths) <= MAX_EXAMPLE_NODES and max(depths) <= MAX_EXAMPLE_DEPTH


def _label_from_main_text(page: str, main_text: str) -> dict[str, list]:
    nodes = parse_blocks(page)
    main_blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
    return _build_labelled_tree(nodes, [node.text in main_blocks for node in nodes])


def _label_from_article_tag(page: str) -> dict[str, list] | None:
    nodes = parse_blocks(page)
    is_main = label_article_nodes(nodes)
    return _build_labelled_tree(nodes, is_main) if is_main else None


def _mask_non_name_features(tree: dict) -> dict:
    """Return a copy where named nodes have only name features, forcing the model to use them."""
    masked_features = (
        [f for f in node_features if f.startswith("name ")] or node_features
        for node_features in tree["features"]
    )
    return tree | {"features": list(masked_features)}


def _build_labelled_tree(nodes: list[Node], is_main: list[bool]) -> dict[str, list]:
    """Featurize a tree and assign each node its target state.

    Ancestors of the smallest element containing all main blocks are labelled ``FRAME``.
    """
    main_block_counts = list(map(int, is_main))
    for index in range(len(nodes) - 1, 0, -1):
        main_block_counts[nodes[index].parent] += main_block_counts[index]
    states = [CONTENT if count else BOILERPLATE for count in main_block_counts]
    for node, count in zip(nodes[1:], main_block_counts[1:]):
        if count == main_block_counts[0] > 0 and not node.text:
            states[node.parent] = FRAME
    return _featurize_tree(nodes) | {"states": states}
