"""Connected components and pointer chain resolution in a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from tunelink.scaling.joins import lookup_join
from tunelink.scaling.scratch import materialize_with_count, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the minimum node of their component.

    ``edge_list`` has two columns of the same orderable type. The result has ``node`` and
    ``component`` for every linked node except each component's minimum, which is its own label.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It never increases the edge count, and it reads a
    node's neighbours only through a min aggregation and a join, so high-degree nodes need no
    special handling.
    """
    src, dst = (col(name) for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    edges, changed_count = materialize_with_count(edges.distinct())
    while changed_count:
        previous = edges
        edges, changed_count = materialize_with_count(
            _small_star(_large_star(previous)), col("moved")
        )
        release(previous)
    return edges.select("node", col("parent").alias("component"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent").select(
        "node",
        coalesce("least", "parent").alias("parent"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    is_extra_parent = col("parent") != col("least")
    return (
        lookup_join(edges, _get_min_parents(edges), "node")
        .select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            col("least").alias("parent"),
            (col("moved") | is_extra_parent).alias("moved"),
        )
        .groupBy("node", "parent")
        .agg(F.max("moved").alias("moved"))
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their terminal nodes.

    The result has ``node``, ``end`` and ``hops``; the last two are null if the chain leads into a
    cycle. Each iteration doubles the distance covered (pointer jumping). A terminating chain has a
    node at every distance from its end, so once an iteration resolves no new nodes, only cycles
    remain.
    """
    pointers = pointers.toDF("node", "end")
    paths = pointers.select(
        "*", lit(1).cast("long").alias("hops"), lit(False).alias("ended")
    )
    paths, resolved_count = materialize_with_count(paths)
    while resolved_count:
        previous = paths
        paths, resolved_count = materialize_with_count(
            _double_paths(previous), col("arrived")
        )
        release(previous)
    return paths.select("node", _null_unless_ended("end"), _null_unless_ended("hops"))


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select("node", struct("end", "hops", "ended")).toDF(
        "end", "next"
    )
    has_ended = coalesce("next.ended", lit(True))
    return lookup_join(paths, next_paths, "end").select(
        "node",
        coalesce("next.end", "end").alias("end"),
        (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
        (has_ended & ~col("ended")).alias("arrived"),
        has_ended.alias("ended"),
    )


def _null_unless_ended(name: str) -> Column:
    return when(col("ended"), col(name)).alias(name)
