"""Multi-source and all-pairs shortest paths in a directed graph.

An edge goes from ``source`` to ``target`` and has a non-negative integer ``value``. Without a
``deadline`` column, the cost of a path is the sum of its values. With one, the graph is
time-dependent: an edge can be traversed only if the current cost is at most its deadline, and its
value, which is greater than the deadline, becomes the new cost.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources.scratch import materialise, new_scratch_path, workspace

HOPS_PER_BUNDLE = 64

_PATH_KEY = ["origin", "node"]


def shortest_paths(edges: DataFrame, origins: FilterValues = None) -> DataFrame:
    """Return the minimum ``cost`` from each ``origin`` to every other reachable ``node``.

    ``origins`` optionally restricts the start nodes. Each iteration expands only the frontier (the
    paths that just improved), aggregates the candidates to the minimum per pair, and writes only
    those that improve on the known cost. All frontiers are merged once, when one is empty.
    """
    spark = edges.sparkSession
    with workspace(spark) as persist_result:
        edges = materialise(edges.filter(F.col("source") != F.col("target")))
        hops = materialise(_build_salted_hops(edges))
        candidates = (
            narrow(hops, origins, "source")
            .drop("bundle")
            .toDF(*_PATH_KEY, "cost", "bundles")
        )
        frontier_dir = new_scratch_path(spark, "frontiers")
        reader = spark.read.schema(candidates.schema)
        for iteration in count():
            candidates.write.parquet(f"{frontier_dir}/{iteration}")
            frontier = reader.parquet(f"{frontier_dir}/{iteration}")
            known_paths = reader.parquet(frontier_dir, recursiveFileLookup=True)
            if frontier.isEmpty():
                return persist_result(
                    known_paths.groupBy(_PATH_KEY).agg(F.min("cost").alias("cost"))
                )
            candidates = _filter_improved_paths(
                _expand_frontier(frontier, hops, edges), known_paths
            )


def _build_salted_hops(edges: DataFrame) -> DataFrame:
    """Return the cheapest edge per node pair, salted to spread high-degree nodes across tasks.

    ``bundle`` is the hop's salt bucket, and ``bundles`` is the bucket count of its target node.
    """
    hops = edges.groupBy("source", "target").agg(F.min("value").alias("value"))
    bucket_counts = hops.groupBy("source").agg(
        F.ceil(F.count("*") / HOPS_PER_BUNDLE).alias("size")
    )
    hops = join_skewed(hops, bucket_counts, ["source"])
    hops = join_skewed(
        hops, bucket_counts.toDF("target", "bundles"), ["target"], "left"
    )
    salt = F.pmod(F.hash("target"), F.col("size")).alias("bundle")
    return hops.select("source", "target", "value", "bundles", salt)


def _expand_frontier(
    frontier: DataFrame, hops: DataFrame, edges: DataFrame
) -> DataFrame:
    """Extend the frontier by one hop and return the minimum cost per origin and node."""
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("bundles") - 1)).alias(
        "bundle"
    )
    expanded = (
        frontier.select("origin", F.col("node").alias("source"), "cost", exploded_salt)
        .join(hops, ["source", "bundle"])
        .filter(F.col("origin") != F.col("target"))
    )
    if "deadline" in edges.columns:
        expanded = _find_next_connections(expanded, edges)
    else:
        expanded = expanded.withColumn("cost", F.col("cost") + F.col("value"))
    min_aggs = [F.min(column).alias(column) for column in ("cost", "bundles")]
    return expanded.groupBy("origin", F.col("target").alias("node")).agg(*min_aggs)


def _filter_improved_paths(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    known_paths = known_paths.select(
        *(F.col(name).alias(f"known_{name}") for name in (*_PATH_KEY, "cost"))
    )
    key_conditions = [F.col(name) == F.col(f"known_{name}") for name in _PATH_KEY]
    # A shuffle hash join avoids sorting the known paths or broadcasting them all.
    join_conditions = [*key_conditions, F.col("known_cost") <= F.col("cost")]
    return candidates.join(
        known_paths.hint("shuffle_hash"), join_conditions, "left_anti"
    )


def _find_next_connections(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """For each path and next hop, find the minimum value among edges whose deadline it meets.

    This as-of join unions the paths with the edges and sorts by deadline to avoid a many-to-many
    join. Each window partition holds one row per origin and one per deadline.
    """
    arrival_time = F.col("cost").alias("deadline")
    events = paths.select("source", "target", "origin", "bundles", arrival_time)
    asof_window = (
        Window.partitionBy("source", "target")
        .orderBy(F.desc("deadline"), F.asc_nulls_first("origin"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(edges, allowMissingColumns=True)
        .withColumn("cost", F.min("value").over(asof_window))
        .dropna(subset=["origin", "cost"])
    )
