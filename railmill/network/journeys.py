"""Shortest-path queries between stations.

Runs and routes are first deduplicated into station-to-station edges, so the search scales with
network size rather than traffic volume. Pass ``origins`` to restrict the starting stations.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.runs import sorted_stops
from railmill.functions.amounts import TOTAL_TYPE
from railmill.functions.lists import adjacent_pairs
from railmill.functions.times import microseconds_since, plus_microseconds, timestamp
from railmill.operators.narrowing import FilterValues
from railmill.operators.paths import shortest_paths
from railmill.sources.railway import Railway, Source, open_railway

_STATION_PAIR = ("from_station_id", "to_station_id")


def fewest_trains_between_stations(
    spark: SparkSession, source: Source, *, origins: FilterValues = None
) -> DataFrame:
    """Compute the minimum number of trains from each station to every other reachable station.

    Each train is taken from its source to its destination. Schedule times are ignored.
    """
    railway = open_railway(spark, source)
    edges = _filter_known_stations(
        _read_runs(railway).select("source", "target").distinct(), railway
    )
    paths = shortest_paths(edges.withColumn("value", F.lit(1).cast("bigint")), origins)
    return paths.withColumn("cost", F.col("cost").cast("int")).toDF(
        *_STATION_PAIR, "trains_needed"
    )


def earliest_arrivals(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    origins: FilterValues = None,
) -> DataFrame:
    """Compute the earliest arrival for each station pair, departing at or after ``now``.

    Each run is taken from source to destination. Assumes zero transfer time and no waiting limit.
    """
    railway = open_railway(spark, source)
    start_ts = F.col("starting_ts")
    end_ts = F.col("ending_ts")
    edges = (
        _read_runs(railway)
        .filter((start_ts >= timestamp(now)) & (end_ts > start_ts))
        .groupBy("source", "target", "starting_ts")
        .agg(F.min(end_ts).alias("ending_ts"))
        .select(
            "source",
            "target",
            microseconds_since(now, start_ts).alias("deadline"),
            microseconds_since(now, end_ts).alias("value"),
        )
    )
    paths = shortest_paths(_filter_known_stations(edges, railway), origins)
    arrival_ts = plus_microseconds(now, F.col("cost"))
    return paths.withColumn("cost", arrival_ts).toDF(*_STATION_PAIR, "earliest_arrival")


def shortest_rail_distances(
    spark: SparkSession, source: Source, *, origins: FilterValues = None
) -> DataFrame:
    """Compute the exact shortest track distance for each pair of connected stations.

    Consecutive route stops form an undirected edge if the segment length is positive. Each pair
    lists the smaller station id first, or the origin first when ``origins`` is given.
    """
    valid_stops = F.filter(
        sorted_stops(),
        lambda stop: stop["station_id"].isNotNull()
        & stop["distance_from_source"].isNotNull(),
    )
    endpoints = F.array("earlier.station_id", "later.station_id")
    segment_length = F.col("later.distance_from_source") - F.col(
        "earlier.distance_from_source"
    )
    edges = (
        open_railway(spark, source)
        .rows("routes")
        .select(valid_stops.alias("stops"))
        .select(F.inline(adjacent_pairs(F.col("stops"))))
        .filter(segment_length > 0)
        .withColumn("ends", F.explode(F.array(endpoints, F.reverse(endpoints))))
        .groupBy(F.col("ends")[0].alias("source"), F.col("ends")[1].alias("target"))
        .agg((F.min(segment_length) * 100).cast("bigint").alias("value"))
    )
    paths = shortest_paths(edges, origins)
    if origins is None:
        paths = paths.filter(F.col("origin") < F.col("node"))
    distance = (F.col("cost") * Decimal("0.01")).cast(TOTAL_TYPE)
    return paths.withColumn("cost", distance).toDF(*_STATION_PAIR, "distance_km")


def _read_runs(railway: Railway) -> DataFrame:
    column_mapping = {"source_station_id": "source", "destination_station_id": "target"}
    return railway.delivered("schedules").withColumnsRenamed(column_mapping)


def _filter_known_stations(edges: DataFrame, railway: Railway) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            railway.keys("stations").toDF(endpoint), endpoint, "left_semi"
        )
    return edges
