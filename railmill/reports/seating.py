"""Coach composition, seat availability and occupancy reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.runs import rename_run_columns, sorted_stops
from railmill.entities.stock import coaches, seat_price, seats
from railmill.functions.amounts import or_zero
from railmill.functions.lists import adjacent_pairs
from railmill.functions.rows import any_null
from railmill.functions.times import time_or_now
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources.railway import Source, open_railway
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY

_COACH_KEY = ["train_id", "coach_code"]


def seat_availability(
    spark: SparkSession, source: Source, *, runs: FilterValues = None
) -> DataFrame:
    """Return booked seats, available seats and seat price for each coach of each run.

    ``runs`` filters by (train id, start time) pairs. Refunds do not release seats, and overbooked
    coaches have negative availability. Bookings are pre-aggregated into a map of per-coach counts
    for each run, so the much larger result is never shuffled.
    """
    railway = open_railway(spark, source)
    priced_coaches = coaches(railway.rows("trains")).withColumn(
        "price_per_seat", seat_price()
    )
    tickets = narrow(
        rename_run_columns(railway.rows("tickets", *SCHEDULED_RUN_KEY)), runs, *RUN_KEY
    )
    booked_counts = (
        railway.rows("passengers", *_COACH_KEY)
        .join(tickets, ["pnr", "train_id"])
        .groupBy(*RUN_KEY, "coach_code")
        .agg(F.count("passenger_id").alias("count"))
        .join(priced_coaches.select(_COACH_KEY), _COACH_KEY)
        .groupBy(*RUN_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("coach_code", "count"))).alias(
                "booked"
            )
        )
    )
    booked_seats = F.coalesce(F.try_element_at("booked", "coach_code"), F.lit(0))
    return (
        narrow(railway.keys("schedules"), runs, *RUN_KEY)
        .join(booked_counts, list(RUN_KEY), "left")
        .join(priced_coaches, "train_id")
        .select(
            *RUN_KEY,
            "coach_code",
            "train_name",
            "coach_type",
            "total_seats",
            booked_seats.alias("booked_seats"),
            (F.col("total_seats") - booked_seats).alias("available_seats"),
            "base_fare",
            "class_name",
            "class_multiplier",
            "price_per_seat",
        )
    )


def coach_composition(spark: SparkSession, source: Source) -> DataFrame:
    """Count coaches and configured seats by train and coach type."""
    return (
        coaches(open_railway(spark, source).rows("trains"))
        .groupBy("train_id", "coach_type", "train_name")
        .agg(
            F.count("*").alias("num_coaches"), F.sum("total_seats").alias("total_seats")
        )
        .orderBy("train_id", F.asc_nulls_last("coach_type"))
    )


def seat_reconciliation(
    spark: SparkSession,
    source: Source,
    *,
    seat_table: DataFrame | str | None = None,
    trains: FilterValues = None,
) -> DataFrame:
    """Compare each coach's configured seat count with its row count in the seat table.

    ``seat_table`` is a DataFrame or a Parquet path. If omitted, the seats are generated, which
    reveals coaches that exceed the seat numbering limit.
    """
    coach_config = coaches(
        narrow(open_railway(spark, source).rows("trains"), trains, "train_id")
    )
    if seat_table is None:
        seat_table = seats(coach_config)
    elif isinstance(seat_table, str):
        seat_table = spark.read.parquet(seat_table)
    seat_counts = (
        narrow(seat_table, trains, "train_id")
        .groupBy(_COACH_KEY)
        .agg(F.count("*").alias("seats_defined"))
    )
    return coach_config.join(seat_counts, _COACH_KEY, "left").select(
        *_COACH_KEY,
        "train_name",
        "coach_type",
        F.col("total_seats").alias("seats_configured"),
        or_zero("seats_defined"),
    )


def seat_double_bookings(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return seats assigned to multiple passengers on a run, with the earliest booking's PNR."""
    railway = open_railway(spark, source)
    seat_key = ["starting_ts", *_COACH_KEY, "seat_number"]
    seat_assignments = railway.rows("passengers", *_COACH_KEY, "seat_number").filter(
        F.col("coach_code").isNotNull() & F.col("seat_number").isNotNull()
    )
    tickets = rename_run_columns(
        railway.rows("tickets", *SCHEDULED_RUN_KEY, "booking_ts")
    )
    return (
        join_skewed(seat_assignments, tickets, ["pnr", "train_id"])
        .groupBy(*seat_key, "pnr", time_or_now("booking_ts", now))
        .agg(F.count("passenger_id").alias("count"))
        .groupBy(seat_key)
        .agg(
            F.sum("count").alias("claims"),
            F.count("*").alias("bookings"),
            F.min(F.struct("booking_ts", "pnr"))["pnr"].alias("first_pnr"),
        )
        .filter(F.col("claims") > 1)
        .select(
            *RUN_KEY, "coach_code", "seat_number", "claims", "bookings", "first_pnr"
        )
    )


def leg_occupancy(
    spark: SparkSession, source: Source, *, runs: FilterValues = None
) -> DataFrame:
    """Count passengers on board between each pair of consecutive stops of each run.

    A ticket spans from the first stop at its boarding station to the first stop at its
    destination. Tickets are pre-aggregated by journey segment, so the size of each run's array is
    bounded by its stop pairs rather than its ticket count.
    """
    railway = open_railway(spark, source)
    # The first join implies this filter; applying it to both branches lets Spark reuse the shuffle.
    schedules = narrow(railway.rows("schedules", "route_id"), runs, *RUN_KEY).filter(
        ~any_null(*RUN_KEY)
    )
    stop_station_ids = sorted_stops()["station_id"].alias("calls")
    routes = railway.rows("routes").select("route_id", stop_station_ids)
    endpoints = ["boarding_station", "destination_station"]
    segment = F.struct(
        F.array_position("calls", F.col("boarding_station")).alias("boards"),
        F.array_position("calls", F.col("destination_station")).alias("leaves"),
        "passengers",
    )
    run_segments = (
        rename_run_columns(
            railway.rows("tickets", *SCHEDULED_RUN_KEY, *endpoints, "passenger_count")
        )
        .transform(narrow, runs, *RUN_KEY)
        .groupBy(*RUN_KEY, *endpoints)
        .agg(F.sum("passenger_count").alias("passengers"))
        .join(schedules, list(RUN_KEY))
        .join(routes, "route_id")
        .select(*RUN_KEY, segment.alias("stretch"))
        .filter(F.col("stretch.boards").between(1, F.col("stretch.leaves") - 1))
        .groupBy(*RUN_KEY)
        .agg(F.collect_list("stretch").alias("stretches"))
    )
    leg_no = F.col("index") + 1
    return (
        schedules.join(run_segments, list(RUN_KEY), "left")
        .join(
            routes.select("route_id", adjacent_pairs(F.col("calls")).alias("legs")),
            "route_id",
        )
        .select(*RUN_KEY, "stretches", F.posexplode("legs").alias("index", "leg"))
        .select(
            *RUN_KEY,
            leg_no.alias("leg_no"),
            F.col("leg.earlier").alias("from_station_id"),
            F.col("leg.later").alias("to_station_id"),
            _count_on_board(F.col("stretches"), leg_no).alias("on_board"),
        )
    )


def _count_on_board(segments: Column, leg_no: Column) -> Column:
    def add_passengers(acc: Column, segment: Column) -> Column:
        covers_leg = (segment["boards"] <= leg_no) & (leg_no < segment["leaves"])
        return F.when(covers_leg, acc + segment["passengers"]).otherwise(acc)

    zero = F.lit(0).cast("bigint")
    return F.coalesce(F.aggregate(segments, zero, add_passengers), zero)
