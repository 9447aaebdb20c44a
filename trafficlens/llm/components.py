"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import ensure_checkpoint_dir


#: Nodes that may have so large a share of the edges that these are joined without a shuffle: one in so many edges.
HOT_SHARE = 1000


def _with_roots(edges: DataFrame, roots: DataFrame, node: str, n_edges: int) -> DataFrame:
    """``u``, ``v`` and the root of the end ``node`` of each edge.

    ``roots`` has ``node``, its number of edges ``n`` and ``root``. Nodes with more than one in ``HOT_SHARE`` of the edges
    are few by that measure, so they are broadcast, and no task gets all edges of one of them.
    """
    many = n_edges // HOT_SHARE + 1
    hot = F.broadcast(roots.where(F.col("n") > many).select(F.col("node").alias(node), F.col("root").alias("hot_root")))
    found = edges.join(hot, node, "left")
    others = roots.where(F.col("n") <= many).select(F.col("node").alias(node), "root")
    return (found.where("hot_root is null").join(others, node).select("u", "v", "root")
            .union(found.where("hot_root is not null").select("u", "v", "hot_root")))


def _link_larger(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it, itself included."""
    around = edges.union(edges.select("v", "u")).toDF("node", "other")
    smallest = around.groupBy("node").agg(F.count("*").alias("n"), F.least(F.min("other"), F.col("node")).alias("root"))
    return _with_roots(edges, smallest, "v", n_edges).select("u", F.col("root").alias("v")).distinct()


def _link_smaller(edges: DataFrame, n_edges: int) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy(F.col("u").alias("node")).agg(F.count("*").alias("n"), F.min("v").alias("root"))
    moved = _with_roots(edges, smallest, "u", n_edges).where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(smallest.select("node", "root")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``u`` and ``v``; direction, repeats and loops don't matter,
    rows with a null are ignored. Returns ``node`` and ``component``, one row for each node;
    no edges give no rows.

    Two re-linking steps alternate until nothing changes, which takes about as many rounds as
    the logarithm of the largest component. The number of edges never grows, no step gathers a
    node's neighbours in one task, and each step is stored in the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
           .distinct().checkpoint())
    before = None
    while (state := now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = state
        if state[0]:
            now = _link_smaller(_link_larger(now, state[0]).checkpoint(), state[0]).checkpoint()
    return now.toDF("node", "component").union(now.select("v", "v").distinct())
