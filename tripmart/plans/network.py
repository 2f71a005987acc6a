"""Zone flow graph: importance ranking and connected components of trip links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.graph import connected_components, pagerank, weighted_edges
from tripmart.plans.warehouse import fact_of


def zone_flow_pagerank_of(fact: DataFrame, tol: float = 1e-9) -> DataFrame:
    """PageRank of zones over trip links weighted by trip counts (self-loops kept)."""
    edges = weighted_edges(fact, "pickup_location_id", "dropoff_location_id")
    return pagerank(edges, tol=tol).select(F.col("node").alias("zone_id"), "rank")


def zone_flow_components_of(fact: DataFrame) -> DataFrame:
    """Connected components of the undirected trip graph, labelled by their smallest zone id."""
    edges = weighted_edges(fact, "pickup_location_id", "dropoff_location_id")
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component").select(F.col("node").alias("zone_id"), "component", "component_size")


def zone_flow_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone importance in the trip flow graph (PageRank, damping 0.85, weights = trips)."""
    return zone_flow_pagerank_of(fact_of(spark, source_dir))


def zone_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected components of the zone trip graph."""
    return zone_flow_components_of(fact_of(spark, source_dir))
