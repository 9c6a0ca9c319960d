"""The published route network: airports as vertices, flights as edges.

Flights are first reduced to one weighted edge per directed route, so the
iterative algorithms run on a graph whose size is bounded by the number of
routes, not the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import bfs_levels, connected_components, pagerank
from tarmac.plans import common
from tarmac.session import cut_lineage

HUB_RANK_DAMPING = 0.85


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per (Origin, Dest), nulls included, stored once for all that is read from it."""
    return cut_lineage(flights.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("w")))


def route_graph(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices[id], edges[src, dst, w]) of the directed route network, from ``route_counts``."""
    edges = routes.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()) \
        .select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), "w")
    codes = routes.selectExpr("stack(2, Origin, Dest) AS id").where(F.col("id").isNotNull()).distinct()
    return codes, edges


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's connected part of the route network (direction ignored) and its size."""
    vertices, edges = route_graph(route_counts(common.published_rows(spark, data_dir, ())))
    comps = connected_components(vertices, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("id").alias("airport_code"), "component", "component_size")


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's stationary random-walk score over flight-weighted directed routes."""
    vertices, edges = route_graph(route_counts(common.published_rows(spark, data_dir, ())))
    ranks = pagerank(vertices, edges, damping=HUB_RANK_DAMPING)
    return ranks.select(F.col("id").alias("airport_code"), "score")


def min_legs_from_airport(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest flights from ``start`` (default: the busiest departure airport) to every reachable airport."""
    routes = route_counts(common.published_rows(spark, data_dir, ()))
    if start is None:
        departures = routes.where(F.col("Origin").isNotNull()).groupBy("Origin").agg(F.sum("w").alias("n"))
        start = next((r["Origin"] for r in departures.orderBy(F.col("n").desc(), "Origin").take(1)), None)
    _, edges = route_graph(routes)
    levels = bfs_levels(edges, start)
    return levels.select(F.col("id").alias("airport_code"), F.col("level").cast("int").alias("legs"))
