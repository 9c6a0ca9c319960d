"""Iterative graph algorithms on DataFrames: connected components, PageRank, breadth-first levels.

Vertices and edges are DataFrames; each round is a join plus a grouped
aggregation, and the state is checkpointed into the session's checkpoint
folder every few rounds so the plan never grows with the number of rounds
and a lost executor recomputes at most those rounds. Nothing is collected
except one number per convergence check. A result is returned only once it is
final; reaching ``max_rounds`` before that raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

CHECKPOINT_EVERY = 10


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, once each, without self loops."""
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = fwd.unionByName(fwd.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(id, component): the smallest id reachable from each vertex, direction ignored.

    Every vertex ties its larger neighbours, then its smaller ones, to the
    smallest id it knows. Links get shorter by about half in each round, so a
    long chain takes few more rounds than a short one, and there are never more
    links than at the start. It ends when each vertex has one link, to the
    smallest of its component. ``vertices`` holds both ends of all edges.
    """
    links = cut_lineage(undirected(edges).where(F.col("src") > F.col("dst")))
    for _ in range(max_rounds):
        if not _still_linked(links):
            break
        nearest = links.groupBy("src").agg(F.min("dst").alias("least"))
        larger = links.join(nearest.withColumnRenamed("src", "dst"), "dst", "left") \
            .select("src", F.coalesce("least", "dst").alias("dst"))
        nearest = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = larger.join(nearest, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).where("src != dst")
        links = cut_lineage(smaller.unionByName(nearest.withColumnRenamed("least", "dst")).distinct())
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    found = links.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def _still_linked(links: DataFrame) -> bool:
    """Whether any vertex has two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.col("src").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .unionByName(links.select(F.col("dst").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not ends.where(F.col("up") + F.col("down") > 1).where("up > 0").isEmpty()


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 500) -> DataFrame:
    """(id, score): stationary scores of the weighted random walk with teleport, summing to 1.

    ``edges`` has columns src, dst, w (positive weights). A vertex without
    out-edges spreads its score evenly over all vertices. Iterates until the
    L1 change over a block of rounds is below ``tol``.

    Spreading evenly is also what teleporting does, so both only scale the
    scores: the rounds follow the out-edges alone, score lost at vertices
    without any included, and the result is divided by its total at the end.
    No round needs a sum over all vertices.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select("id", F.lit(None).cast("double").alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    base = cut_lineage(vertices.select("id", F.lit(1.0 / n).alias("score")))
    ranks, rounds = base, 0
    while rounds < max_rounds:
        previous = ranks
        for _ in range(CHECKPOINT_EVERY):
            # A left join keeps the plan of many rounds quick to optimize; what it adds is one row without an id.
            sent = ranks.join(trans, ranks["id"] == trans["src"], "left").select(
                F.col("dst").alias("id"), (F.lit(damping) * F.col("score") * F.col("p")).alias("score"))
            ranks = base.unionByName(sent).groupBy("id").agg(F.sum("score").alias("score"))
            rounds += 1
        ranks = cut_lineage(ranks)
        delta, total = ranks.join(previous.select("id", F.col("score").alias("old")), "id") \
            .agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
        if delta < tol * total:
            break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    return ranks.where(F.col("id").isNotNull()).select("id", (F.col("score") / F.lit(total)).alias("score"))


def bfs_levels(edges: DataFrame, start, max_rounds: int = 100_000) -> DataFrame:
    """(id, level): fewest directed edges from ``start`` to each reachable vertex, start excluded."""
    links = cut_lineage(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    visited = cut_lineage(spark.createDataFrame([(start, 0)], "id string, level int"))
    frontier = visited
    level = 0
    while level < max_rounds:
        level += 1
        nxt = links.join(frontier, links["src"] == frontier["id"]).select(F.col("dst").alias("id")).distinct()
        nxt = nxt.join(visited, "id", "left_anti").select("id", F.lit(level).alias("level"))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(nxt))
        frontier = nxt
    else:
        raise RuntimeError(f"vertices are still being reached after {max_rounds} rounds")
    return visited.where(F.col("level") > 0)
