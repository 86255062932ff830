"""Distributed connected components for large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.operators.joins import join_skewed
from railmill.sources.scratch import materialise, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another with the minimum node id of its ``component``.

    ``edges`` has two columns of node ids. The large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) alternate until every component is a
    star centred on its minimum node. Paths shrink geometrically and the edge count never grows.
    Each step is an aggregation and a join, so no adjacency list is collected in a single task.
    """
    spark, id_cols = edges.sparkSession, edges.columns
    edges = edges.dropna().select(
        F.greatest(*id_cols).alias("high"), F.least(*id_cols).alias("low")
    )
    with workspace(spark) as persist_result:
        edges = materialise(edges.filter(F.col("high") != F.col("low")).distinct())
        while not _has_converged(edges):
            edges = materialise(_small_star(materialise(_large_star(edges))))
        members = edges.select(F.explode(F.array("high", "low")), "low")
        return persist_result(members.toDF("node", "component").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_ids = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    joined_df = join_skewed(edges, min_ids, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        join_skewed(edges, min_ids, ["high"])
        .select(node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
