"""Allocate seats to waitlisted passengers.

Assigning each passenger in turn to the first suitable seat pairs the n-th passenger with the n-th
seat, so both allocation passes join on row numbers instead of iterating over passengers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database.catalog import PASSENGER
from railmill.database.folding import is_database, get_lookup_source
from railmill.entities.runs import rename_run_columns
from railmill.entities.stock import coaches, seats
from railmill.functions.rows import any_null
from railmill.functions.times import time_or_now
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.operators.ranking import add_row_numbers
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import PASSENGERS, RUN_KEY, SCHEDULED_RUN_KEY
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

_PASSENGER_KEY = ["pnr", "passenger_id"]
_SEAT_KEY = ["coach_code", "seat_number"]


def waitlist_seat_allocation(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    runs: FilterValues = None,
) -> DataFrame:
    """Allocate each run's free seats to its waitlisted passengers in booking order.

    Passengers are admitted up to the number of free seats. They get their requested berth type if
    available ('preferred'), otherwise any remaining seat ('other_berth'); the rest stay 'waiting'.
    A missing booking time defaults to ``now``. Returns every waitlisted passenger. The full
    passenger table is written to ``output_dir``, preserving existing seat assignments. If that is
    a database, its own tables are read and updated.
    """
    store = TableStore(spark, output_dir)
    railway = get_lookup_source(store, open_railway(spark, source))
    railway.verify("schedules", "trains", "tickets", "passengers")
    target_table = PASSENGER if is_database(store) else PASSENGERS

    with workspace(spark) as persist:
        new_passengers_df = store.unseen(PASSENGERS, railway.rows("passengers"))
        passengers_df = materialise(
            new_passengers_df.unionByName(store.read(PASSENGERS))
        )
        tickets_df = rename_run_columns(
            railway.rows("tickets", *SCHEDULED_RUN_KEY, "booking_ts")
        )
        tickets_df = join_skewed(
            narrow(tickets_df, runs, *RUN_KEY), railway.keys("schedules"), RUN_KEY
        )
        bookings_df = materialise(
            join_skewed(passengers_df, tickets_df, ["pnr", "train_id"]).select(
                *_PASSENGER_KEY,
                *RUN_KEY,
                *_SEAT_KEY,
                "berth_pref",
                time_or_now("booking_ts", now),
            )
        )
        unseated_df = bookings_df.filter(any_null(*_SEAT_KEY)).drop(*_SEAT_KEY)
        waitlist_df = materialise(
            add_row_numbers(
                unseated_df, "queue_position", RUN_KEY, ["booking_ts", *_PASSENGER_KEY]
            )
        )
        allocations_df = materialise(
            _allocate_seats(
                waitlist_df,
                materialise(_find_free_seats(waitlist_df, bookings_df, railway)),
            )
        )

        result_df = persist(
            waitlist_df.join(allocations_df, _PASSENGER_KEY, "left").select(
                *_PASSENGER_KEY,
                *RUN_KEY,
                F.col("queue_position").cast("int"),
                *_SEAT_KEY,
                "berth_type",
                F.coalesce("outcome", F.lit("waiting")).alias("outcome"),
            )
        )
        new_seats_df = allocations_df.select(
            *_PASSENGER_KEY, F.struct(*_SEAT_KEY).alias("new")
        )
        updated_df = passengers_df.join(
            new_seats_df, _PASSENGER_KEY, "left"
        ).withColumns(
            {name: F.coalesce(F.col("new")[name], name) for name in _SEAT_KEY}
        )
        store.commit(replace={target_table: updated_df})
    return result_df


def _find_free_seats(
    waitlist_df: DataFrame, bookings_df: DataFrame, railway: Railway
) -> DataFrame:
    """Return the unassigned seats on runs that have a waitlist."""
    runs_df = waitlist_df.select(*RUN_KEY).distinct()
    trains_df = narrow(
        railway.rows("trains", "coaches"), runs_df.select("train_id"), "train_id"
    )
    occupied_seats_df = bookings_df.select(*RUN_KEY, *_SEAT_KEY).dropna().distinct()
    return (
        seats(coaches(trains_df))
        .join(runs_df, "train_id")
        .join(occupied_seats_df, [*RUN_KEY, *_SEAT_KEY], "left_anti")
    )


def _allocate_seats(waitlist_df: DataFrame, free_seats_df: DataFrame) -> DataFrame:
    """Assign free seats to passengers. Window partitions are bounded by a train's seat count."""
    capacity_df = free_seats_df.groupBy(*RUN_KEY).count()
    admitted_df = join_skewed(waitlist_df, capacity_df, RUN_KEY).filter(
        F.col("queue_position") <= F.col("count")
    )
    berth_requests_df = admitted_df.withColumnRenamed("berth_pref", "berth_type")
    preferred_df = materialise(
        _match_seats_by_rank(berth_requests_df, free_seats_df, "berth_type")
    )
    fallback_df = _match_seats_by_rank(
        admitted_df.join(preferred_df, _PASSENGER_KEY, "left_anti"),
        free_seats_df.join(preferred_df, [*RUN_KEY, *_SEAT_KEY], "left_anti"),
    )
    return (
        preferred_df.withColumn("outcome", F.lit("preferred"))
        .unionByName(fallback_df.withColumn("outcome", F.lit("other_berth")))
        .drop(*RUN_KEY)
    )


def _match_seats_by_rank(
    passengers_df: DataFrame, free_seats_df: DataFrame, *match_columns: str
) -> DataFrame:
    window = Window.partitionBy(*RUN_KEY, *match_columns)
    seat_window = window.orderBy("coach_code", F.col("seat_number").cast("int"))
    return (
        passengers_df.withColumn(
            "turn", F.row_number().over(window.orderBy("queue_position"))
        )
        .join(
            free_seats_df.withColumn("turn", F.row_number().over(seat_window)),
            [*RUN_KEY, *match_columns, "turn"],
        )
        .select(*_PASSENGER_KEY, *RUN_KEY, *_SEAT_KEY, "berth_type")
    )
