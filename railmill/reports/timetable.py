"""Timetable reports: train search, schedules and route timings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.places import join_station
from railmill.entities.runs import elapsed_seconds_at_stops, sorted_stops
from railmill.functions.amounts import AMOUNT_TYPE, ratio
from railmill.functions.times import (
    SECONDS_PER_HOUR,
    plus_seconds,
    seconds_between,
    timestamp,
)
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RUN_KEY

_ENDPOINT_COLUMNS = ("source_station_id", "destination_station_id")


def trains_between_stations(
    spark: SparkSession,
    source: Source,
    *,
    departing_from: datetime = datetime(2026, 4, 15),
    departing_to: datetime = datetime(2026, 4, 16, 23, 59, 59),
    station_pairs: FilterValues = None,
) -> DataFrame:
    """Return runs that depart within the given time range, inclusive of both bounds.

    ``station_pairs`` filters by (source, destination) ids; intermediate stops are not matched.
    The route shown is the train's regular route, even if the run is diverted.
    """
    railway = open_railway(spark, source)
    runs = railway.rows("schedules", *_ENDPOINT_COLUMNS, "ending_ts").filter(
        F.col("starting_ts").between(timestamp(departing_from), timestamp(departing_to))
    )
    return (
        _with_endpoint_names(narrow(runs, station_pairs, *_ENDPOINT_COLUMNS), railway)
        .join(
            railway.rows("trains", "train_name", "train_type", "route_id"), "train_id"
        )
        .join(railway.rows("routes", "route_name"), "route_id")
        .select(
            *RUN_KEY,
            "train_name",
            "train_type",
            "route_name",
            "ending_ts",
            *_ENDPOINT_COLUMNS,
            "source_station",
            "destination_station",
        )
    )


def upcoming_schedule(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    trains: FilterValues = None,
) -> DataFrame:
    """Return runs that start after ``now``, with their source and destination station names."""
    railway = open_railway(spark, source)
    runs = railway.rows("schedules", *_ENDPOINT_COLUMNS, "ending_ts").filter(
        F.col("starting_ts") > timestamp(now)
    )
    return (
        _with_endpoint_names(narrow(runs, trains, "train_id"), railway)
        .join(railway.rows("trains", "train_name"), "train_id")
        .select(
            "train_id",
            F.col("starting_ts").alias("departure_time"),
            "train_name",
            F.col("ending_ts").alias("arrival_time"),
            "source_station",
            "destination_station",
        )
    )


def trains_via_station(
    spark: SparkSession, source: Source, *, stations: FilterValues = None
) -> DataFrame:
    """Return the trains whose regular route stops at each station, including those with no runs."""
    railway = open_railway(spark, source)
    route_stops = railway.rows("routes").select(
        "route_id",
        "route_name",
        F.explode(F.array_distinct("stops.station_id")).alias("station_id"),
    )
    return (
        route_stops.join(
            narrow(railway.keys("stations"), stations, "station_id"), "station_id"
        )
        .join(railway.rows("trains", "train_name", "route_id"), "route_id")
        .select("station_id", "train_id", "train_name", "route_name")
    )


def route_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average journey time and speed of each route, fastest first.

    Runs are attributed to their train's regular route. The speed is null unless the average
    journey time is positive.
    """
    railway = open_railway(spark, source)
    train_totals = (
        railway.rows("schedules", "ending_ts")
        .groupBy("train_id")
        .agg(
            F.sum(seconds_between("starting_ts", "ending_ts")).alias("seconds"),
            F.count("ending_ts").alias("timed_runs"),
        )
    )
    route_totals = (
        train_totals.join(railway.rows("trains", "route_id"), "train_id")
        .groupBy("route_id")
        .agg(F.sum("seconds").alias("seconds"), F.sum("timed_runs").alias("timed_runs"))
    )
    seconds = F.col("seconds")
    scale = F.col("timed_runs") * SECONDS_PER_HOUR
    speed = F.when(seconds > 0, ratio(F.col("total_distance") * scale, seconds))
    return (
        route_totals.join(
            railway.rows("routes", "route_name", "total_distance"), "route_id"
        )
        .select(
            "route_id",
            "route_name",
            "total_distance",
            F.try_divide(seconds.cast("double"), scale).alias("avg_hours"),
            speed.alias("avg_speed_kmph"),
        )
        .orderBy(F.desc_nulls_last("avg_speed_kmph"), "route_id")
    )


def run_stop_timeline(
    spark: SparkSession, source: Source, *, runs: FilterValues = None
) -> DataFrame:
    """Return arrival and departure timestamps per run and stop, with leg distance and duration.

    Offsets, including midnight rollovers, are computed once per route and added to each run's
    start time.
    """
    railway = open_railway(spark, source)
    start = F.col("starting_ts")
    return (
        narrow(railway.rows("schedules", "route_id"), runs, *RUN_KEY)
        .join(route_timeline(spark, railway), "route_id")
        .select(
            *RUN_KEY,
            "stop_no",
            "station_id",
            plus_seconds(start, F.col("arrives_after")).alias("arrival_ts"),
            plus_seconds(start, F.col("departs_after")).alias("departure_ts"),
            "leg_km",
            "leg_seconds",
        )
    )


def route_timeline(
    spark: SparkSession, source: Source, *, routes: FilterValues = None
) -> DataFrame:
    """Return arrival and departure offsets per route and stop, with leg distance and duration.

    Offsets are in seconds from the route's first scheduled time. Routes store only times of day,
    so a time earlier than the previous one rolls over to the next day.
    """
    stops = (
        narrow(open_railway(spark, source).rows("routes"), routes, "route_id")
        .select("route_id", sorted_stops().alias("stops"))
        .withColumn("elapsed", elapsed_seconds_at_stops(F.col("stops")))
        .select("*", F.posexplode("stops").alias("index", "stop"))
    )
    index = F.col("index")
    previous_departure, arrival, departure = (
        F.get("elapsed", 2 * index + i) for i in (-1, 0, 1)
    )
    previous_km = F.get("stops", index - 1)["distance_from_source"]
    return stops.select(
        "route_id",
        (index + 1).alias("stop_no"),
        "stop.station_id",
        arrival.alias("arrives_after"),
        departure.alias("departs_after"),
        (F.col("stop.distance_from_source") - previous_km)
        .cast(AMOUNT_TYPE)
        .alias("leg_km"),
        (arrival - previous_departure).alias("leg_seconds"),
    )


def _with_endpoint_names(runs: DataFrame, railway: Railway) -> DataFrame:
    runs = join_station(
        runs, railway, "source_station_id", source_station="station_name"
    )
    return join_station(
        runs, railway, "destination_station_id", destination_station="station_name"
    )
