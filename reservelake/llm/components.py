"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reservelake.llm.batches import rebatch
from reservelake.llm.frames import salted_join
from reservelake.session import materialize

EDGES_PER_TASK = 250_000


class DisjointSets:
    """Union-find over integers, where the root of each set is its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def least(self, member: int) -> int:
        """Find the root (smallest member) of the set containing ``member``."""
        while (parent := self.parents.get(member, member)) != member:
            self.parents[member] = member = self.parents.get(parent, parent)
        return member

    def merge(self, first: int, second: int) -> bool:
        """Merge the sets containing two members and return whether they were disjoint."""
        min_root, max_root = sorted((self.least(first), self.least(second)))
        if min_root != max_root:
            self.parents[max_root] = min_root
        return min_root != max_root


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``component``, the smallest id in its connected component.

    ``links`` is an edge list with two id columns. Alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) turn each component into
    a star in few iterations, even if it is a long chain. Each task first contracts the edges in its
    own partition, ``links_per_task`` at a time.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_compute_local_components, rebatch(batches, links_per_task))

    endpoint_cols = [F.col(name).cast("long") for name in links.columns]
    local_components_df = (
        links.select(*endpoint_cols)
        .dropna()
        .mapInArrow(contract_edges, "node long, component long")
    )
    edges = _materialize_edges(local_components_df.distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.toDF("node", "component").filter("node > component"), "links"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    agg_exprs = F.min("component").alias("least"), F.count("*").alias("count")
    min_neighbours_df = edges.groupBy("node").agg(*agg_exprs)
    return salted_join(
        edges, materialize(min_neighbours_df, "least-neighbours"), "node", "component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = _with_min_neighbour(
        edges.union(edges.select("component", "node"))
    )
    larger_neighbours_df = bidirectional_df.filter("component > node")
    return _materialize_edges(
        larger_neighbours_df.select("component", F.least("node", "least")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.expr("if(component = least, node, component)")
    return _materialize_edges(
        _with_min_neighbour(edges).select(source_node, "least").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints_df = edges.select("node").union(edges.select("component").distinct())
    return endpoints_df.groupBy("node").count().filter("count > 1").isEmpty()


def _compute_local_components(links: pa.RecordBatch) -> pa.RecordBatch:
    union_find = DisjointSets()
    for src, dst in zip(*(column.to_pylist() for column in links.columns)):
        union_find.merge(src, dst)
    nodes = list(union_find.parents)
    columns = [
        pa.array(ids, pa.int64()) for ids in (nodes, map(union_find.least, nodes))
    ]
    return pa.record_batch(columns, names=["node", "component"])
