"""Look up bookings and their passengers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.places import join_station
from railmill.entities.runs import rename_run_columns
from railmill.entities.sales import ticket_facts
from railmill.functions.amounts import AMOUNT_TYPE, ratio
from railmill.functions.labels import first_matching_label
from railmill.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    time_or_now,
    timestamp,
)
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.operators.ranking import add_row_numbers
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RAW_TABLES, RUN_KEY, SCHEDULED_RUN_KEY
from railmill.sources.scratch import materialise

_JOURNEY_KEY = (
    "user_id",
    "boarding_station",
    "destination_station",
    *SCHEDULED_RUN_KEY,
)


def pnr_details(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    pnrs: FilterValues = None
) -> DataFrame:
    """Return the journey, payer, fare and trip status of each booking.

    ``passenger_name`` is the account holder who booked. A started run with no end time stays in
    progress. Tickets with no matching user, payment, run, train or station are excluded.
    """
    railway = open_railway(spark, source)
    hours = ratio(
        seconds_between("starting_ts", "ending_ts"),
        F.lit(SECONDS_PER_HOUR),
        AMOUNT_TYPE,
    )
    status = first_matching_label(
        {
            "Upcoming": F.col("starting_ts") > timestamp(now),
            "Completed": F.col("ending_ts") < timestamp(now),
        },
        otherwise="In Progress",
    )
    tickets = rename_run_columns(
        railway.rows("tickets", "transaction_id", "passenger_count", *_JOURNEY_KEY)
    )
    tickets = requested_tickets = narrow(tickets, pnrs, "pnr")
    if isinstance(pnrs, DataFrame):
        # Materialise so that Spark has size statistics to decide whether to broadcast.
        tickets = requested_tickets = materialise(tickets)
    elif pnrs is not None:
        # Safe to broadcast: there is at most one ticket per listed PNR.
        requested_tickets = F.broadcast(tickets)

    def read_related(table_name: str, *columns: str) -> DataFrame:
        join_keys = (
            None
            if pnrs is None
            else requested_tickets.select(*RAW_TABLES[table_name].key)
        )
        return railway.rows(table_name, *columns, among=join_keys)

    # Join the feeds first to keep shuffled rows narrow; add train and station names afterwards.
    tickets = (
        tickets.join(read_related("schedules", "ending_ts"), list(RUN_KEY))
        .join(read_related("payments"), "transaction_id")
        .join(
            read_related("registered_users", "user_name", "email", "phone"), "user_id"
        )
    )
    if pnrs is None:
        tickets = _get_shared_trips(
            railway, tickets, "scheduled AND paid AND registered"
        )
    tickets = tickets.join(
        railway.rows("trains", "train_name", "train_type"), "train_id"
    )
    for station_col, city_col in (
        ("boarding_station", "from_city"),
        ("destination_station", "to_city"),
    ):
        tickets = join_station(
            tickets,
            railway,
            station_col,
            **{station_col: "station_name", city_col: "city"}
        )
    return tickets.select(
        "pnr",
        F.col("user_name").alias("passenger_name"),
        "email",
        "phone",
        "train_name",
        "train_type",
        "boarding_station",
        "from_city",
        "destination_station",
        "to_city",
        F.col("starting_ts").alias("journey_start"),
        F.col("ending_ts").alias("journey_end"),
        hours.alias("journey_hours"),
        "passenger_count",
        F.col("amount").alias("ticket_fare"),
        "payment_method",
        time_or_now("payment_time", now),
        status.alias("trip_status"),
    )


def user_trip_history(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    users: FilterValues = None
) -> DataFrame:
    """Return each user's trips, numbered from the latest departure and marked past or upcoming.

    Includes refunded tickets. Numbering spans many tasks for skewed users such as travel agencies.
    """
    railway = open_railway(spark, source)
    tickets = rename_run_columns(
        railway.rows("tickets", *_JOURNEY_KEY, "booking_ts", "passenger_count")
    )
    trips = join_skewed(
        narrow(tickets, users, "user_id"), railway.keys("schedules"), RUN_KEY
    )
    trips = trips.join(railway.rows("registered_users", "user_name"), "user_id")
    if users is None:
        trips = _get_shared_trips(railway, trips, "scheduled AND registered")
    trips = (
        trips.join(railway.rows("trains", "train_name"), "train_id")
        .transform(
            join_station, railway, "boarding_station", from_station="station_name"
        )
        .transform(
            join_station, railway, "destination_station", to_station="station_name"
        )
    )
    status = F.when(F.col("starting_ts") > timestamp(now), "Upcoming").otherwise("Past")
    history = trips.select(
        "pnr",
        "user_id",
        "user_name",
        "train_name",
        "from_station",
        "to_station",
        F.col("starting_ts").alias("departure"),
        time_or_now("booking_ts", now),
        "passenger_count",
        status.alias("trip_status"),
    )
    return add_row_numbers(
        history, "trip_no", ["user_id"], [F.desc("departure"), "pnr"]
    )


def upcoming_passenger_journeys(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    travellers: FilterValues = None
) -> DataFrame:
    """Return each passenger's journeys that depart at or after ``now``.

    ``travellers`` filters by pairs of exact name and date of birth. Passengers with a null
    date of birth cannot be identified and are excluded.
    """
    railway = open_railway(spark, source)
    passengers = railway.rows("passengers", "passenger_name", "gender", "dob").filter(
        F.col("dob").isNotNull()
    )
    tickets = rename_run_columns(railway.rows("tickets", *_JOURNEY_KEY))
    journeys = (
        _get_shared_trips(
            railway,
            join_skewed(tickets, railway.keys("schedules"), RUN_KEY),
            "scheduled",
        )
        .filter(F.col("starting_ts") >= timestamp(now))
        .join(railway.rows("trains", "train_name"), "train_id")
        .join(narrow(passengers, travellers, "passenger_name", "dob"), "pnr")
    )
    for station_col in ("boarding_station", "destination_station"):
        journeys = join_station(
            journeys, railway, station_col, **{station_col: "station_name"}
        )
    return journeys.select(
        "pnr",
        "passenger_id",
        "passenger_name",
        "gender",
        "dob",
        "user_id",
        "train_name",
        "boarding_station",
        "destination_station",
        F.col("starting_ts").alias("departure"),
    )


def passengers_by_pnr(
    spark: SparkSession, source: Source, *, pnrs: FilterValues = None
) -> DataFrame:
    """Return the passengers on each ticket, ordered by PNR."""
    railway = open_railway(spark, source)
    return (
        narrow(railway.rows("passengers", "passenger_name", "dob"), pnrs, "pnr")
        .join(railway.rows("tickets", "user_id"), "pnr")
        .select("pnr", "passenger_id", "user_id", "passenger_name", "dob")
        .orderBy("pnr", "passenger_id")
    )


def _get_shared_trips(railway: Railway, trips: DataFrame, predicate: str) -> DataFrame:
    return railway.shared(
        trips, ticket_facts, lambda facts: rename_run_columns(facts.filter(predicate))
    )
