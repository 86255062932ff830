"""Match the payment stream with the ticket stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.sources.railway import ParquetRailway
from railmill.sources.schemas import Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore
from railmill.streaming.running import MAX_FILES_PER_BATCH, MicroBatch, consume_stream

PAYMENT_OUTCOMES = Table(
    "payment_outcomes",
    {
        "transaction_id": "string",
        "pnr": "string",
        "payment_time": "timestamp_ntz",
        "amount": "decimal(12,2)",
        "booking_ts": "timestamp_ntz",
        "outcome": "string",
    },
    key=("transaction_id", "pnr"),
    event_time="payment_time",
)

# Payments and bookings share one schema; an event with a null pnr is a payment.
SEEN_EVENTS = Table(
    "seen_payment_events",
    {
        "transaction_id": "string",
        "pnr": "string",
        "event_ts": "timestamp_ntz",
        "amount": "decimal(12,2)",
    },
    key=("transaction_id", "pnr"),
    event_time="event_ts",
)


def stream_payment_matching(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    tolerance: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Reconcile payments with tickets to find payments that have no booking.

    A ticket matches its payment if it was booked within ``tolerance`` before or after it. A
    payment with no matching ticket is written as 'unmatched' on arrival, and that row is deleted
    if a matching ticket arrives later. Payments with a null timestamp are skipped.
    """
    railway = ParquetRailway(spark, source)
    store = TableStore(spark, output_dir)
    payments = railway.stream(
        "payments", files_per_batch, "transaction_id", "payment_time", "amount"
    )
    bookings = railway.stream(
        "tickets", files_per_batch, "transaction_id", "booking_ts", "pnr"
    )
    events = payments.withColumnRenamed("payment_time", "event_ts").unionByName(
        bookings.withColumnRenamed("booking_ts", "event_ts"), allowMissingColumns=True
    )
    consume_stream(
        events,
        store,
        PAYMENT_OUTCOMES.name,
        partial(_match_payments, tolerance=tolerance),
        every,
    )
    return store.read(PAYMENT_OUTCOMES)


def _match_payments(batch: MicroBatch, tolerance: timedelta) -> None:
    store = batch.store
    periods = batch.periods(SEEN_EVENTS, margin=tolerance)
    incoming = batch.rows.dropna(subset=["transaction_id", "event_ts"]).distinct()
    new_events = materialise(store.unseen(SEEN_EVENTS, incoming, periods))

    existing = store.matching(SEEN_EVENTS, new_events.select("transaction_id"), periods)
    existing = existing.withColumn("new", F.lit(False))
    events = new_events.withColumn("new", F.lit(True)).unionByName(existing)
    payments = events.filter(F.col("pnr").isNull()).select(
        "transaction_id", F.col("event_ts").alias("payment_time"), "amount", "new"
    )
    bookings = events.filter(F.col("pnr").isNotNull()).select(
        "transaction_id", "pnr", F.col("event_ts").alias("booking_ts"), "new"
    )

    def join_bookings(payments_df: DataFrame, bookings_df: DataFrame) -> DataFrame:
        within_tolerance = F.abs(F.col("booking_ts") - F.col("payment_time")) <= F.lit(
            tolerance
        )
        return payments_df.join(bookings_df.drop("new"), "transaction_id").filter(
            within_tolerance
        )

    # Join incrementally: one side is always new, so existing pairs are never joined again.
    matches = materialise(
        join_bookings(payments.filter("new"), bookings).unionByName(
            join_bookings(payments.filter("NOT new"), bookings.filter("new"))
        )
    )
    matched_payments = matches.select(payments.columns).distinct()
    unmatched_payments = payments.filter("new").join(
        matched_payments, "transaction_id", "left_anti"
    )
    null_ticket_columns = {"pnr": F.lit(None).cast("string"), "booking_ts": F.lit(None)}
    outcomes = matches.withColumn("outcome", F.lit("booked")).unionByName(
        unmatched_payments.withColumns(
            {**null_ticket_columns, "outcome": F.lit("unmatched")}
        )
    )
    retractions = matched_payments.filter("NOT new").withColumns(null_ticket_columns)
    outcomes = batch.upserted(PAYMENT_OUTCOMES, outcomes, displaced=retractions)
    store.commit(
        replace_days={PAYMENT_OUTCOMES: outcomes}, append={SEEN_EVENTS: new_events}
    )
