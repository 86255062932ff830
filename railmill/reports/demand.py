"""Passenger demand reports by date, boarding station and train.

Passenger totals use each ticket's ``passenger_count`` and include refunded tickets.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.places import join_station
from railmill.functions.amounts import AMOUNT_TYPE, or_zero, percent, ratio
from railmill.functions.times import date_or_today, time_or_now
from railmill.operators.ranking import top_n
from railmill.sources.railway import Railway, Source, open_railway


def busiest_boarding_stations(
    spark: SparkSession, source: Source, *, limit: int = 5
) -> DataFrame:
    """Return the top boarding stations by booking count, breaking ties by lowest station id."""
    railway = open_railway(spark, source)
    boardings = _aggregate_bookings(railway, "boarding_station").toDF(
        "station_id", "total_boardings", "total_passengers"
    )
    stations = railway.rows("stations", "station_name", "city", "is_junction")
    station_boardings = stations.join(boardings, "station_id")
    return top_n(station_boardings, limit, F.desc("total_boardings"), "station_id")


def popular_trains(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking and passenger totals for each train with bookings, most booked first."""
    bookings = _aggregate_train_bookings(
        open_railway(spark, source), "train_name", "train_type"
    )
    return bookings.orderBy(F.desc("total_bookings"), "train_id")


def train_group_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average passengers per booking for each train, highest first."""
    group_size = ratio(F.col("total_passengers"), F.col("total_bookings"), AMOUNT_TYPE)
    return (
        _aggregate_train_bookings(open_railway(spark, source), "train_name")
        .withColumn("avg_passengers_per_booking", group_size)
        .orderBy(F.desc("avg_passengers_per_booking"), "train_id")
    )


def daily_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Return passenger totals per travel date, latest first."""
    return _aggregate_daily_load(open_railway(spark, source)).orderBy(
        F.desc("travel_date")
    )


def weekly_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking and passenger totals per ISO week of travel."""
    week = F.trunc(F.col("schedule_starting_ts").cast("date"), "week").alias(
        "week_start"
    )
    return _aggregate_bookings(
        open_railway(spark, source), "schedule_starting_ts", week
    ).select(
        "week_start",
        F.extract(F.lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "total_bookings",
        "total_passengers",
    )


def passenger_moving_average(
    spark: SparkSession, source: Source, *, days: int = 7
) -> DataFrame:
    """Return daily passenger totals with a trailing moving average over ``days`` calendar days.

    Dates without tickets are omitted rather than treated as zero. Each daily total is exploded
    into every window that contains it, which avoids moving the whole series to one partition.
    """
    if days < 1:
        raise ValueError("the window must cover at least one day")
    return (
        _aggregate_daily_load(open_railway(spark, source))
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("travel_date", "ahead").alias("travel_date"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("total_passengers"))).alias(
                "own_passengers"
            ),
            F.count("*").cast("int").alias("days_in_window"),
            F.avg("total_passengers").alias("moving_avg"),
        )
        .filter(F.col("own_passengers").isNotNull())
        .withColumnRenamed("own_passengers", "total_passengers")
    )


def daily_cancellations(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return booked and refunded ticket counts for each date with bookings, latest first.

    Refunds are grouped by refund date rather than booking date, so the rate can exceed 100%.
    Null dates default to the date of ``now``.
    """
    railway = open_railway(spark, source)
    bookings = (
        railway.rows("tickets", "booking_ts")
        .groupBy(time_or_now("booking_ts", now).cast("date").alias("booking_date"))
        .agg(F.count("*").alias("total_bookings"))
    )
    cancellations = (
        railway.delivered("ticket_refunds")
        .groupBy(date_or_today("refund_date", now).alias("booking_date"))
        .agg(F.count_distinct("pnr").alias("cancelled_bookings"))
    )
    rate = percent(F.col("cancelled_bookings"), F.col("total_bookings"))
    return (
        bookings.join(cancellations, "booking_date", "left")
        .select("booking_date", "total_bookings", or_zero("cancelled_bookings"))
        .withColumn("cancellation_rate_percent", rate)
        .orderBy(F.desc("booking_date"))
    )


def approx_unique_customers(
    spark: SparkSession, source: Source, *, precision: int = 14
) -> DataFrame:
    """Estimate distinct booking users per boarding zone by day, week and month.

    A single scan builds a HyperLogLog sketch with ``2 ** precision`` buckets per station and day.
    Rollups merge those sketches, so ticket rows are never shuffled. The default precision gives
    a relative error of about 0.8%.
    """
    railway = open_railway(spark, source)
    return (
        railway.delivered("tickets")
        .filter(F.col("user_id").isNotNull() & F.col("booking_ts").isNotNull())
        .groupBy(F.col("booking_ts").cast("date").alias("day"), "boarding_station")
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("sketch"))
        .transform(join_station, railway, "boarding_station", zone_id="zone_id")
        .withColumns({"week": F.trunc("day", "week"), "month": F.trunc("day", "month")})
        .unpivot(
            ["zone_id", "sketch"],
            ["day", "week", "month"],
            "period_kind",
            "period_start",
        )
        .groupBy("zone_id", "period_kind", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("unique_customers"))
    )


def _aggregate_bookings(
    railway: Railway, column: str, group_by: Column | None = None
) -> DataFrame:
    """Count bookings and passengers by ``column``, or by a ``group_by`` expression over it."""
    return (
        railway.rows("tickets", column, "passenger_count")
        .groupBy(column if group_by is None else group_by)
        .agg(
            F.count("*").alias("total_bookings"),
            F.sum("passenger_count").alias("total_passengers"),
        )
    )


def _aggregate_train_bookings(railway: Railway, *train_columns: str) -> DataFrame:
    bookings = _aggregate_bookings(railway, "schedule_train_id")
    trains = railway.rows("trains", *train_columns)
    return trains.join(
        bookings.withColumnRenamed("schedule_train_id", "train_id"), "train_id"
    )


def _aggregate_daily_load(railway: Railway) -> DataFrame:
    travel_date = F.col("schedule_starting_ts").cast("date").alias("travel_date")
    return _aggregate_bookings(railway, "schedule_starting_ts", travel_date).drop(
        "total_bookings"
    )
