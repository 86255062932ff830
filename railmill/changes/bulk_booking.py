"""Ingest bookings in bulk, writing each payment, ticket and its passengers atomically."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.changes.loads import ACCEPTED
from railmill.clock import DEFAULT_NOW
from railmill.database.catalog import COACH, PASSENGER, PAYMENT, SEAT, TICKETS
from railmill.database.enforcing import DUPLICATE_KEY, compare_with_stored
from railmill.database.folding import get_lookup_source
from railmill.database.rules import Relation
from railmill.database.unfolding import ONE_TO_ONE_SOURCES
from railmill.entities.stock import coaches, seat_count
from railmill.functions.amounts import or_zero
from railmill.functions.labels import first_matching_label
from railmill.operators.combining import union_all
from railmill.operators.concurrency import run_concurrently
from railmill.operators.joins import flag_outranked, join_skewed
from railmill.operators.ranking import first_per_key
from railmill.operators.sieve import left_join_sparse, find_duplicate_candidates
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import SCHEDULED_RUN_KEY
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

NO_TICKET = "no_ticket"

# Rejection reasons in priority order. Seat conflicts are checked only if none of these applies.
REJECTION_REASONS = [
    NO_TICKET,
    "bad_payment",
    "payment_reused",
    "unknown_user",
    "unknown_station",
    "unknown_run",
    "bad_count",
    "bad_passenger",
    "unknown_seat",
]

_BOOKING_TABLES = (PAYMENT, TICKETS, PASSENGER)
_RUN_SEAT_KEY = ["schedule_starting_ts", "schedule_train_id", *SEAT.key]

BookingFrames = dict[Relation, DataFrame]


def booking_ingest(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Write valid bookings atomically and quarantine all rows of invalid ones with the reason.

    Returns each processed ticket with its outcome and the number of passengers stored for it.
    When bookings share a payment or a seat, an existing booking takes precedence, then the earliest
    new one. Missing timestamps default to ``now``.

    A booking's rows may arrive out of order across batches. Payments and passengers without a
    ticket are quarantined as 'no_ticket', and a ticket without its payment as 'bad_payment'. They
    are released and revalidated when a related row arrives. Late-arriving passengers are added to
    an existing ticket if they are all valid. Existing rows are immutable: a row with the same key
    but different values is rejected as 'duplicate_key'.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    railway.verify(*(ONE_TO_ONE_SOURCES[table] for table in _BOOKING_TABLES))

    def stage_table(table: Relation) -> DataFrame:
        df = compare_with_stored(railway.whole(ONE_TO_ONE_SOURCES[table]), table, store)
        return materialise(table.with_defaults(df, now), compact=True)

    with workspace(spark) as keep_result:
        batch = dict(
            zip(
                _BOOKING_TABLES,
                run_concurrently(spark, stage_table, _BOOKING_TABLES),
                strict=True,
            )
        )
        quarantined = _read_quarantined_rows(batch, store)
        batch |= {
            table: batch[table].unionByName(df) for table, df in quarantined.items()
        }
        validated = _validate_bookings(batch, store, get_lookup_source(store, railway))
        summary = keep_result(
            _summarise_outcomes(validated[TICKETS], batch[PASSENGER], store)
        )
        _write_bookings(validated, store)
    return summary


def _read_quarantined_rows(batch: BookingFrames, store: TableStore) -> BookingFrames:
    """Return quarantined rows for the batch's bookings, excluding keys already in the batch."""
    if TICKETS.quarantine not in store:
        return {}

    def read_related(table: Relation, **key_sources: Sequence[DataFrame]) -> DataFrame:
        key_dfs = (
            union_all(df.select(key) for df in dfs) for key, dfs in key_sources.items()
        )
        matched = union_all(
            store.matching(table.quarantine, key_df.dropna()) for key_df in key_dfs
        )
        matched = store.unseen(table, matched.drop("outcome"))
        matched = first_per_key(
            matched.join(batch[table], list(table.key), "left_anti"), table.key
        )
        return materialise(
            matched.withColumns({"stored": F.lit(False), "conflicting": F.lit(False)})
        )

    payments, tickets, passengers = (batch[table] for table in _BOOKING_TABLES)
    quarantined_tickets = read_related(
        TICKETS, transaction_id=[payments, tickets], pnr=[passengers]
    )
    quarantined = {
        PAYMENT: read_related(PAYMENT, transaction_id=[tickets, quarantined_tickets]),
        TICKETS: quarantined_tickets,
        PASSENGER: read_related(PASSENGER, pnr=[tickets, quarantined_tickets]),
    }
    return {table: df for table, df in quarantined.items() if not df.isEmpty()}


def _validate_bookings(
    batch: BookingFrames, store: TableStore, lookups: Railway
) -> BookingFrames:
    """Add an ``outcome`` to each row. The checks work on keys alone and return only failures."""
    payments, tickets, passengers = (
        batch[table].filter("NOT stored") for table in _BOOKING_TABLES
    )
    existing_tickets = store.matching(TICKETS, passengers.select("pnr"))
    bookings = tickets.select(TICKETS.columns).unionByName(existing_tickets)
    first_reason_index = F.min(
        F.array_position(F.lit(REJECTION_REASONS), F.col("fault"))
    ).cast("int")
    failures = materialise(
        _find_ticket_failures(tickets, payments, store, lookups)
        .unionByName(_find_passenger_failures(passengers, bookings, lookups))
        .groupBy("pnr")
        .agg(F.element_at(F.lit(REJECTION_REASONS), first_reason_index).alias("fault"))
    )
    valid_bookings = left_join_sparse(bookings, failures, "pnr").filter("fault IS NULL")
    failures = failures.unionByName(
        materialise(_find_seat_conflicts(passengers, valid_bookings, store))
    )

    payment_failures = materialise(
        _find_payment_failures(payments, left_join_sparse(tickets, failures, "pnr"))
    )
    flagged = {
        PAYMENT: left_join_sparse(
            batch[PAYMENT], payment_failures, "transaction_id"
        ).withColumn(
            "fault",
            F.when(F.isnull("transaction_id"), NO_TICKET).otherwise(F.col("fault")),
        ),
        TICKETS: left_join_sparse(batch[TICKETS], failures, "pnr"),
        PASSENGER: left_join_sparse(batch[PASSENGER], failures, "pnr"),
    }
    duplicate_outcome = first_matching_label(
        {DUPLICATE_KEY: F.col("conflicting"), ACCEPTED: F.col("stored")}
    )
    outcome = F.coalesce(duplicate_outcome, "fault", F.lit(ACCEPTED))
    return {table: df.withColumn("outcome", outcome) for table, df in flagged.items()}


def _ticket_priority(stored: bool = False) -> Column:
    """Build the sort key for resolving conflicts: existing tickets first, then booking time, PNR."""
    return F.struct(F.lit(not stored).alias("new"), "booking_ts", "pnr").alias("rank")


def _tag_failures(df: DataFrame, reason: str) -> DataFrame:
    return df.select("pnr", F.lit(reason).alias("fault"))


def _find_conflicting_tickets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the PNRs of new tickets that match an existing or earlier ticket on ``keys``."""
    candidates = materialise(find_duplicate_candidates(df, *keys).distinct())
    conflicts = flag_outranked(
        candidates.filter("rank.new"), "late", keys, "rank", candidates
    ).filter("late")
    return conflicts.select("rank.pnr").distinct()


def _find_ticket_failures(
    tickets: DataFrame, payments: DataFrame, store: TableStore, lookups: Railway
) -> DataFrame:
    def find_orphans(parent_keys: DataFrame, *columns: str) -> DataFrame:
        return join_skewed(tickets, parent_keys.toDF(*columns), columns, "left_anti")

    transaction_ids = tickets.select("transaction_id")
    payments = payments.select(PAYMENT.columns).unionByName(
        store.matching(PAYMENT, transaction_ids)
    )
    valid_payments = payments.filter(~PAYMENT.out_of_bounds("amount")).select(
        "transaction_id"
    )
    incoming = tickets.select("transaction_id", _ticket_priority())
    existing = store.matching(TICKETS, transaction_ids).select(
        "transaction_id", _ticket_priority(stored=True)
    )
    stations = lookups.keys("stations")
    failures = [
        ("bad_payment", find_orphans(valid_payments, "transaction_id")),
        (
            "payment_reused",
            _find_conflicting_tickets(incoming.union(existing), ["transaction_id"]),
        ),
        ("unknown_user", find_orphans(lookups.keys("registered_users"), "user_id")),
        ("unknown_station", find_orphans(stations, "boarding_station")),
        ("unknown_station", find_orphans(stations, "destination_station")),
        ("unknown_run", find_orphans(lookups.keys("schedules"), *SCHEDULED_RUN_KEY)),
        ("bad_count", tickets.filter(TICKETS.out_of_bounds("passenger_count"))),
    ]
    return union_all(_tag_failures(df, reason) for reason, df in failures)


def _find_payment_failures(payments: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return payments with no ticket, or whose earliest ticket (the only eligible one) failed."""
    first_outcome = F.min_by(
        F.coalesce("fault", F.lit(ACCEPTED)), _ticket_priority()
    ).alias("fault")
    return (
        payments.select("transaction_id")
        .distinct()
        .join(
            tickets.groupBy("transaction_id").agg(first_outcome),
            "transaction_id",
            "left",
        )
        .fillna({"fault": NO_TICKET})
        .filter(F.col("fault") != ACCEPTED)
    )


def _find_passenger_failures(
    passengers: DataFrame, bookings: DataFrame, lookups: Railway
) -> DataFrame:
    """Return passenger failures, checking seats by coach capacity to avoid generating all seats."""
    capacities = coaches(lookups.rows("trains")).select(
        *COACH.key, seat_count().alias("seats")
    )
    seat_number = F.col("seat_number").try_cast("int")
    is_valid_seat = (
        seat_number.cast("string") == F.col("seat_number")
    ) & seat_number.between(1, F.col("seats"))
    reason = first_matching_label(
        {
            "bad_passenger": F.col("dob").isNull()
            | PASSENGER.out_of_bounds("passenger_name"),
            "unknown_seat": ~is_valid_seat.eqNullSafe(True),
        }
    )
    flagged = passengers.join(capacities, list(COACH.key), "left").select(
        "pnr", reason.alias("fault")
    )
    orphans = passengers.select("pnr").distinct().join(bookings, "pnr", "left_anti")
    return flagged.dropna().unionByName(_tag_failures(orphans, NO_TICKET))


def _find_seat_conflicts(
    passengers: DataFrame, valid_bookings: DataFrame, store: TableStore
) -> DataFrame:
    """Return otherwise valid bookings that share a seat with an existing or earlier booking."""
    requested = join_skewed(
        passengers,
        valid_bookings.select("pnr", *SCHEDULED_RUN_KEY, _ticket_priority()),
        ["pnr"],
    )
    existing_tickets = store.matching(
        TICKETS, valid_bookings.select(*SCHEDULED_RUN_KEY)
    )
    reserved = (
        store.read(PASSENGER)
        .join(existing_tickets, "pnr")
        .select(*_RUN_SEAT_KEY, _ticket_priority(stored=True))
    )
    seat_assignments = materialise(
        requested.select(reserved.columns).union(reserved), compact=True
    )
    return _tag_failures(
        _find_conflicting_tickets(seat_assignments, _RUN_SEAT_KEY), "seat_taken"
    )


def _summarise_outcomes(
    tickets: DataFrame, passengers: DataFrame, store: TableStore
) -> DataFrame:
    passenger_dfs = [
        passengers.filter("NOT stored"),
        store.matching(PASSENGER, tickets.select("pnr")),
    ]
    counts = union_all(df.select("pnr") for df in passenger_dfs).groupBy("pnr").count()
    written_count = F.when(F.col("outcome") == ACCEPTED, or_zero("count")).otherwise(0)
    return tickets.join(counts, "pnr", "left").select(
        "pnr", "booking_ts", written_count.alias("passengers_written"), "outcome"
    )


def _write_bookings(validated: BookingFrames, store: TableStore) -> None:
    """Append accepted rows and update quarantine to reflect only each row's latest outcome."""
    is_accepted = F.col("outcome") == ACCEPTED
    to_append = {}
    to_replace = {}
    for table, df in validated.items():
        to_append[table] = df.filter(is_accepted & ~F.col("stored"))
        quarantine = table.quarantine
        new_keys = df.filter("NOT stored").select(*table.key)
        rejected = df.filter(~is_accepted).select(quarantine.columns)
        stale = store.matching(quarantine, new_keys).exceptAll(rejected)
        if quarantine not in store or stale.isEmpty():
            to_append[quarantine] = store.unseen(quarantine, rejected)
        else:
            unaffected = store.read(quarantine).join(
                new_keys, list(table.key), "left_anti"
            )
            to_replace[quarantine] = unaffected.unionByName(rejected).distinct()
    store.commit(append=to_append, replace=to_replace)
