"""Station listing and connectivity reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.operators.narrowing import FilterValues, narrow
from railmill.operators.ranking import add_row_numbers
from railmill.sources.railway import Source, open_railway


def city_stations(
    spark: SparkSession, source: Source, *, cities: FilterValues = None
) -> DataFrame:
    """Return the stations in each city with their type, division and zone."""
    stations = narrow(open_railway(spark, source).rows("stations"), cities, "city")
    sort_columns = (
        "city",
        F.desc_nulls_first("is_junction"),
        "station_name",
        "station_id",
    )
    return stations.orderBy(*sort_columns).select(
        "station_id",
        "city",
        "station_name",
        F.when(F.col("is_junction"), "Junction")
        .otherwise("Regular")
        .alias("station_type"),
        "division_name",
        "zone_name",
    )


def junction_route_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct routes that stop at each junction, highest count first."""
    railway = open_railway(spark, source)
    route_counts = (
        railway.rows("routes")
        .select(F.explode(F.array_distinct("stops.station_id")).alias("station_id"))
        .groupBy("station_id")
        .agg(F.count("*").alias("routes_passing_through"))
    )
    return (
        railway.rows("stations")
        .filter("is_junction")
        .join(route_counts, "station_id")
        .select("station_id", "station_name", "city", "routes_passing_through")
        .orderBy(F.desc("routes_passing_through"), "station_id")
    )


def source_only_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Return stations that are a source but never a destination of runs, with their run counts."""
    railway = open_railway(spark, source)
    source_counts = (
        railway.rows("schedules", "source_station_id")
        .groupBy(F.col("source_station_id").alias("station_id"))
        .agg(F.count("*").alias("times_as_source"))
    )
    destinations = railway.delivered("schedules").select(
        F.col("destination_station_id").alias("station_id")
    )
    return (
        railway.rows("stations", "station_name", "city")
        .join(source_counts, "station_id")
        .join(destinations.distinct(), "station_id", "left_anti")
        .orderBy(F.desc("times_as_source"), "station_id")
    )


def stations_without_direct_train(
    spark: SparkSession, source: Source, *, origins: FilterValues = None, limit: int = 5
) -> DataFrame:
    """Return up to ``limit`` stations in each origin's division or zone with no direct run from it.

    To avoid a quadratic self-join within each area, stations are ranked by name once and each
    origin joins only to the leading ranks it can need: ``limit``, plus one for itself, plus one
    for each station in the area that it serves directly.
    """
    railway = open_railway(spark, source)
    area_key = ["area_kind", "area_id"]
    area_stations = railway.rows("stations").unpivot(
        ["station_id", "station_name", "city"], ["division_id", "zone_id"], *area_key
    )
    sort_columns = ["station_name", "station_id"]
    ranked_stations = add_row_numbers(area_stations, "place", area_key, sort_columns)

    origin_areas = narrow(area_stations, origins, "station_id").select(
        F.col("station_id").alias("origin_id"), *area_key
    )
    direct_pairs = (
        railway.delivered("schedules")
        .select("source_station_id", "destination_station_id")
        .toDF("origin_id", "station_id")
        .distinct()
    )
    served_counts = (
        direct_pairs.join(origin_areas, "origin_id")
        .join(area_stations, ["station_id", *area_key], "left_semi")
        .groupBy("origin_id", *area_key)
        .agg(F.count("*").alias("served"))
    )
    max_rank = F.coalesce("served", F.lit(0)) + limit + 1
    candidates = (
        origin_areas.join(served_counts, ["origin_id", *area_key], "left")
        .withColumn("place", F.explode(F.sequence(F.lit(1), max_rank)))
        .join(ranked_stations, [*area_key, "place"])
        .filter(F.col("origin_id") != F.col("station_id"))
        .join(direct_pairs, ["origin_id", "station_id"], "left_anti")
        .select("origin_id", "station_id", "station_name", "city")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("origin_id").orderBy(*sort_columns))
    return candidates.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)
