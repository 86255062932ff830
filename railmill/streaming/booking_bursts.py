"""Alerts on accounts that book many tickets in a short time."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.functions.times import start_of_hour
from railmill.sources.railway import ParquetRailway
from railmill.sources.schemas import Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore
from railmill.streaming.running import MAX_FILES_PER_BATCH, MicroBatch, consume_stream

BURST_ALERTS = Table(
    "burst_alerts",
    {
        "user_id": "string",
        "hour_slot": "timestamp_ntz",
        "bookings_in_hour": "bigint",
        "first_booking_ts": "timestamp_ntz",
        "last_booking_ts": "timestamp_ntz",
    },
    key=("user_id", "hour_slot"),
    event_time="hour_slot",
)
SEEN_BOOKINGS = Table(
    "seen_bookings",
    {
        "pnr": "string",
        "user_id": "string",
        "booking_ts": "timestamp_ntz",
        "hour_slot": "timestamp_ntz",
    },
    key=("pnr",),
    event_time="booking_ts",
)


def stream_booking_bursts(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    min_bookings: int = 3,
) -> DataFrame:
    """Upsert an alert per user and hourly tumbling window with at least ``min_bookings`` tickets.

    An alert is created by the micro-batch that reaches the threshold and updated as more tickets
    arrive for that window. Tickets with a null user or booking time are skipped.
    """
    store = TableStore(spark, output_dir)
    railway = ParquetRailway(spark, source)
    bookings = railway.stream(
        "tickets", files_per_batch, "pnr", "user_id", "booking_ts"
    )
    process_batch = partial(_update_alerts, min_bookings=min_bookings)
    consume_stream(bookings, store, BURST_ALERTS.name, process_batch, every)
    return store.read(BURST_ALERTS)


def _update_alerts(batch: MicroBatch, min_bookings: int) -> None:
    store, alert_key = batch.store, BURST_ALERTS.key
    periods = batch.periods(SEEN_BOOKINGS, margin=timedelta(hours=1))
    new_df = store.unseen(SEEN_BOOKINGS, batch.rows.dropna().distinct(), periods)
    new_df = materialise(
        new_df.withColumn("hour_slot", start_of_hour(F.col("booking_ts")))
    )
    alerts = (
        new_df.unionByName(
            store.matching(SEEN_BOOKINGS, new_df.select(*alert_key), periods)
        )
        .groupBy(*alert_key)
        .agg(
            F.count("*").alias("bookings_in_hour"),
            F.min("booking_ts").alias("first_booking_ts"),
            F.max("booking_ts").alias("last_booking_ts"),
        )
        .filter(F.col("bookings_in_hour") >= min_bookings)
    )
    alerts = batch.upserted(BURST_ALERTS, alerts)
    store.commit(replace_days={BURST_ALERTS: alerts}, append={SEEN_BOOKINGS: new_df})
