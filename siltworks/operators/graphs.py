"""Graph algorithms that converge in a logarithmic number of iterations, checkpointing after each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.operators.rows import union_by_name
from siltworks.session import checkpointed


def resolve_roots(links_df: DataFrame) -> DataFrame:
    """Resolve the root of each `node` by following `parent` pointers.

    A root's parent is null or itself. Returns `node`, `status`, `root` and `hops`. The status is `ok`,
    `dangling` if an ancestor is missing from the table, or `cycle`; `root` and `hops` are null for the last two.

    Uses pointer jumping: each iteration replaces an unresolved pointer with its target's pointer, doubling
    the distance covered. In an acyclic chain, the unresolved node nearest the end is always resolved, so if
    an iteration makes no progress, all remaining nodes must lead into cycles.
    """
    is_unresolved = F.col("status").isNull()
    is_root = F.coalesce("parent", "node") == F.col("node")
    pointers_df = links_df.select(
        "node",
        F.when(is_root, "ok").alias("status"),
        F.coalesce("parent", "node").alias("target"),
        (~is_root).cast("bigint").alias("hops"),
    )

    n_unresolved = pointers_df.filter(is_unresolved).count()
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        targets_df = pointers_df.select(
            F.col("node").alias("target"),
            F.struct("status", "target", "hops").alias("ahead"),
        )
        updated_df = (
            pointers_df.filter(is_unresolved)
            .join(targets_df, "target", "left")
            .select(
                "node",
                F.when(F.col("ahead").isNull(), "dangling")
                .otherwise(F.col("ahead.status"))
                .alias("status"),
                "ahead.target",
                (F.col("hops") + F.col("ahead.hops")).alias("hops"),
            )
        )
        pointers_df = checkpointed(
            union_by_name(pointers_df.filter(~is_unresolved), updated_df).hint(
                "rebalance"
            )
        )
        n_unresolved, prev_n_unresolved = (
            pointers_df.filter(is_unresolved).count(),
            n_unresolved,
        )

    has_root = F.col("status") == "ok"
    return pointers_df.select(
        "node",
        F.coalesce("status", F.lit("cycle")).alias("status"),
        F.when(has_root, F.col("target")).alias("root"),
        F.when(has_root, F.col("hops")).alias("hops"),
    )


def rank_paths(links_df: DataFrame, distance: Column | int = 1) -> DataFrame:
    """Rank the nodes of disjoint paths and cycles, where `parent` is the predecessor of each `node`, if any.

    Returns each node's `head`, its zero-based offset from the head (`place`), and whether it is on a cycle (`closed`).
    The head is a path's parentless node or a cycle's minimum node. `distance` is a node's offset from its parent.

    Each iteration doubles the range of predecessors searched for the best head. A node has converged once the
    preceding range has the same best head: either the path has ended or the ranges overlap around the cycle.
    """
    has_parent = F.col("parent").isNotNull()
    active_df = links_df.select(
        "node",
        F.struct(has_parent.alias("closed"), F.col("node").alias("head")).alias("best"),
        F.lit(0).cast("bigint").alias("place"),
        F.coalesce("parent", "node").alias("target"),
        F.when(has_parent, distance).otherwise(0).cast("bigint").alias("hops"),
    )
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        targets_df = union_by_name(active_df, *converged_dfs).select(
            F.col("node").alias("target"), F.struct("*").alias("ahead")
        )
        has_better_head = F.col("ahead.best") < F.col("best")
        updated_df = checkpointed(
            active_df.join(targets_df.hint("merge"), "target").select(
                "node",
                F.least("best", "ahead.best").alias("best"),
                F.when(has_better_head, F.col("hops") + F.col("ahead.place"))
                .otherwise(F.col("place"))
                .alias("place"),
                "ahead.target",
                (F.col("hops") + F.col("ahead.hops")).alias("hops"),
                (
                    (F.col("ahead.best") == F.col("best")) | ~F.col("ahead.best.closed")
                ).alias("is_final"),
            )
        )
        converged_dfs.append(updated_df.filter("is_final").drop("is_final"))
        active_df = updated_df.filter(~F.col("is_final")).drop("is_final")
    return union_by_name(*converged_dfs).select("node", "best.*", "place")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to the minimum node of its `component`.

    The minimum nodes themselves are omitted. Implements the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each node's minimum
    neighbour is found by aggregation, so no task has to hold all neighbours of a high-degree node.
    """
    directed_df = edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    links_df = checkpointed(
        directed_df.filter(F.col("node") != F.col("lower")).distinct()
    )
    while not _is_star_forest(links_df):
        links_df = checkpointed(_small_star(_large_star(links_df)))
    return links_df.withColumnRenamed("lower", "component")


def _min_neighbours(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    minima_df = _min_neighbours(links_df).withColumnRenamed("node", "lower")
    return (
        links_df.join(minima_df, "lower", "left")
        .select("node", F.coalesce("least", "lower").alias("lower"))
        .distinct()
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    with_min_df = links_df.join(_min_neighbours(links_df), "node")
    return with_min_df.select(
        source_node.alias("node"), F.col("least").alias("lower")
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Return True if every node that links to a smaller node has degree one."""
    endpoints_df = union_by_name(
        links_df.select("node", F.lit(True).alias("is_leaf")),
        links_df.select(F.col("lower").alias("node")),
    )
    degree_check_df = endpoints_df.groupBy("node").agg(
        (F.max("is_leaf") & (F.count("*") > 1)).alias("crowded")
    )
    return degree_check_df.filter("crowded").isEmpty()
