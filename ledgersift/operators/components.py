"""Connected components of a graph, by randomised contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
Each node picks the lowest-hashed node among itself and its neighbours as its representative, and
the representatives form a contracted graph. This converges in a logarithmic number of steps, even
on long chains, each cheaper than the last. The hashes affect only performance, not the result.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.skew import LookupJoin
from ledgersift.sources.folders import stage_with_count


class _CountedEdges(NamedTuple):
    rows: DataFrame
    size: int


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node``, given edges ``a``-``b`` between distinct nodes.

    A component is identified by one of its nodes. To avoid skew, the edges of a high-degree node
    are never sent to a single task: they are aggregated map-side and every join is a ``LookupJoin``.
    """
    mappings = []
    graph = _deduplicate_edges(edges)
    while graph.size or not mappings:
        mapping = _CountedEdges(
            *stage_with_count(
                _assign_components(graph.rows, step=len(mappings)), "groups"
            )
        )
        mappings.append(mapping)
        graph = _deduplicate_edges(_relabel_nodes(graph, ["a", "b"], mapping))
    # Compose the mappings in reverse so that each is joined only to the smaller one after it.
    composed = mappings.pop()
    for mapping in reversed(mappings):
        composed = _CountedEdges(
            _relabel_nodes(mapping, ["component"], composed), mapping.size
        )
    return composed.rows


def _deduplicate_edges(edges: DataFrame) -> _CountedEdges:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    unique_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    return _CountedEdges(*stage_with_count(unique_edges, "edges"))


def _assign_components(edges: DataFrame, step: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        # The first step ranks by node id, which contracts a star centred on its lowest node.
        rank = F.xxhash64(F.lit(step), endpoint) if step else F.col(endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("best"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("best.node", "best.rank").alias("component")
    )


def _relabel_nodes(
    table: _CountedEdges, columns: list[str], mapping: _CountedEdges
) -> DataFrame:
    """Replace the node ids in ``columns`` with their components, leaving unmapped ids unchanged."""
    rows = table.rows
    for column in columns:
        lookup = LookupJoin(rows, [column], table.size, same_keys=table.rows)
        joined = lookup.join(mapping.rows.toDF(column, "_group"), "left", mapping.size)
        rows = joined.withColumn(column, F.coalesce("_group", column)).select(
            *rows.columns
        )
    return rows
