"""Load seats, runs and refunds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database.catalog import SCHEDULE, SEAT, TICKET_REFUND
from railmill.database.enforcing import (
    DUPLICATE_KEY,
    LOADED,
    append_or_quarantine,
    compare_with_stored,
)
from railmill.database.folding import get_lookup_source
from railmill.entities.stock import coaches, seats
from railmill.functions.labels import first_matching_label
from railmill.operators.joins import flag_among
from railmill.sources.railway import Source, open_railway
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore

ACCEPTED = "accepted"


def seat_generation(
    spark: SparkSession, source: Source, *, output_dir: Folder = None
) -> DataFrame:
    """Generate the seats and berth types for every coach and write them to the seat table.

    A rerun overwrites the table, keeping seats in sync with coaches. If ``output_dir`` is a
    database, seats are generated from its own coaches; use ``database_append`` to add new ones.
    """
    store = TableStore(spark, output_dir)
    railway = get_lookup_source(store, open_railway(spark, source))
    railway.verify("trains")
    store.commit(replace={SEAT: seats(coaches(railway.rows("trains", "coaches")))})
    return store.read(SEAT)


def schedule_load(
    spark: SparkSession, source: Source, *, output_dir: Folder = None
) -> DataFrame:
    """Append published runs to the timetable, rejecting unknown trains, routes and stations.

    Returns each run with its number of occurrences in the source and its outcome. Runs are not
    rejected for an inconsistent end time or a diversion. A run that conflicts with the stored run
    for the same train and start time is quarantined as 'duplicate_key'.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    lookup_source = get_lookup_source(store, railway)
    railway.verify("schedules")
    lookup_source.verify("trains", "routes", "stations")
    outcome = first_matching_label(
        {
            DUPLICATE_KEY: F.col("conflicting"),
            LOADED: F.col("stored"),
            "unknown_train": ~F.col("has_train"),
            "unknown_route": ~F.col("has_route"),
            "unknown_station": ~(F.col("has_source") & F.col("has_end")),
        },
        otherwise=LOADED,
    )
    station_keys_df = lookup_source.keys("stations")
    validated_df = materialise(
        railway.delivered("schedules")
        .groupBy(SCHEDULE.columns)
        .agg(F.count("*").alias("deliveries"))
        .transform(compare_with_stored, SCHEDULE, store)
        .transform(flag_among, "has_train", ["train_id"], lookup_source.keys("trains"))
        .transform(flag_among, "has_route", ["route_id"], lookup_source.keys("routes"))
        .transform(flag_among, "has_source", ["source_station_id"], station_keys_df)
        .transform(flag_among, "has_end", ["destination_station_id"], station_keys_df)
        .select(*SCHEDULE.columns, "deliveries", outcome.alias("outcome"))
    )
    append_or_quarantine(store, {SCHEDULE: validated_df}, LOADED)
    return validated_df


def refund_ingest(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Ingest refunds, defaulting missing dates to ``now``, and return each with its outcome.

    Refunds with an unknown ticket, a negative amount or an overlong reason code are rejected. A
    second refund for a ticket, or one exceeding its fare, is accepted; the booking audit reports
    those. A refund that conflicts with the stored row for its ID is quarantined as 'duplicate_key'.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    lookup_source = get_lookup_source(store, railway)
    railway.verify("ticket_refunds")
    lookup_source.verify("tickets")
    outcome = first_matching_label(
        {
            DUPLICATE_KEY: F.col("conflicting"),
            ACCEPTED: F.col("stored"),
            "unknown_pnr": ~F.col("has_ticket"),
            "negative_amount": TICKET_REFUND.out_of_bounds("refund_amount"),
            "too_long": TICKET_REFUND.out_of_bounds("reason_code"),
        },
        otherwise=ACCEPTED,
    )
    validated_df = materialise(
        compare_with_stored(railway.rows("ticket_refunds"), TICKET_REFUND, store)
        .transform(TICKET_REFUND.with_defaults, now)
        .transform(flag_among, "has_ticket", ["pnr"], lookup_source.keys("tickets"))
        .select(*TICKET_REFUND.columns, outcome.alias("outcome"))
    )
    append_or_quarantine(store, {TICKET_REFUND: validated_df}, ACCEPTED)
    return validated_df
