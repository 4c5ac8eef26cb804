"""Build duplicate clusters from exact duplicates and similarity edges between distinct contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.operators.components import connected_components
from ledgersift.operators.skew import join_lookup
from ledgersift.sources.folders import stage_with_count


def exact_duplicate_aggregates(id_column: Column) -> list[Column]:
    """Return the ``first_id`` and ``n_copies`` aggregates for a group of exact duplicates."""
    return [F.min(id_column).alias("first_id"), F.count("*").alias("n_copies")]


def classes(contents: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return contents with an exact duplicate or an edge, adding ``class_id``, ``class_size`` and ``is_head``.

    ``contents`` has a ``key`` and its ``exact_duplicate_aggregates``. ``nodes`` maps a subset of
    keys to a ``node``, and ``edges`` connects nodes ``a`` and ``b``. ``class_id`` is the lowest row
    id in the cluster, and ``is_head`` marks that row's content as the cluster's representative.
    If several contents share that id, the tie is broken by the lowest key.
    """
    components = nodes.join(connected_components(edges), "node").select(
        "key", "component"
    )
    joined = contents.join(components, "key", "left")
    has_edge = F.col("component").isNotNull()
    members, n_members = stage_with_count(
        joined.filter(has_edge | (F.col("n_copies") > 1)), "members"
    )
    sort_key = F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "key")
    representatives = (
        members.filter(has_edge)
        .groupBy("component")
        .agg(F.min(sort_key).alias("head"), F.sum("n_copies").alias("class_size"))
    )
    connected = join_lookup(
        members.filter(has_edge), representatives, ["component"], n_rows=n_members
    )
    exact_only = members.filter(~has_edge).withColumns(
        {"head": sort_key, "class_size": F.col("n_copies")}
    )
    return connected.unionByName(exact_only).select(
        *contents.columns,
        F.col("head.first_id").alias("class_id"),
        "class_size",
        (F.col("head.key") == F.col("key")).alias("is_head"),
    )


def membership_columns(cluster_row: Column, id_column: Column) -> dict[str, Column]:
    """Derive ``class_id``, ``class_size`` and ``kept`` from the matching ``classes`` row, if any."""
    class_id = F.when(cluster_row.isNull(), id_column).otherwise(
        cluster_row["class_id"]
    )
    return {
        "class_id": class_id,
        "class_size": F.coalesce(cluster_row["class_size"], F.lit(1)),
        "kept": cluster_row.isNull()
        | (cluster_row["is_head"] & class_id.eqNullSafe(id_column)),
    }
