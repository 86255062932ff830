"""Streaming jobs that maintain the current status of each run from delay reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.catalog import LIVE_TRAIN_STATUS
from railmill.database.enforcing import LOADED, drop_superseded
from railmill.database.folding import get_lookup_source
from railmill.entities.runs import REPORT_ORDER, rename_run_columns
from railmill.functions.amounts import or_zero
from railmill.functions.labels import first_matching_label
from railmill.functions.times import plus_seconds
from railmill.operators.joins import flag_among
from railmill.sources.periods import Periods, in_periods
from railmill.sources.railway import ParquetRailway, Railway
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY, Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore
from railmill.streaming.running import MAX_FILES_PER_BATCH, MicroBatch, consume_stream

TRAIN_POSITIONS = Table(
    "train_positions",
    {
        "train_id": "string",
        "starting_ts": "timestamp_ntz",
        "station_id": "string",
        "report_id": "bigint",
        "reported_time": "timestamp_ntz",
        "live_status": "string",
        "delay_minutes": "int",
        "expected_end": "timestamp_ntz",
        "worst_delay_minutes": "int",
    },
    key=RUN_KEY,
    event_time="starting_ts",
)

_POSITION_COLUMNS = (*REPORT_ORDER, "station_id", "live_status", "delay_minutes")


def stream_live_status_upsert(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid report for each run and station into the live status table.

    Reports with a negative delay or an unknown run or station are quarantined. A late-arriving
    older report never overwrites a newer one. Schedules are reloaded for each micro-batch to
    pick up newly published runs. If ``output_dir`` is a database, reports are validated against
    its runs and stations instead.
    """
    railway = ParquetRailway(spark, source)
    store = TableStore(spark, output_dir)
    reports = railway.stream(
        "live_train_status", files_per_batch, *LIVE_TRAIN_STATUS.columns
    )
    get_lookup_source(store, railway).verify("schedules", "stations")
    consume_stream(
        reports.fillna({"delay_minutes": 0}),
        store,
        LIVE_TRAIN_STATUS.name,
        lambda batch: _upsert_status(
            batch, get_lookup_source(store, ParquetRailway(spark, source))
        ),
        every,
    )
    return store.read(LIVE_TRAIN_STATUS)


def _upsert_status(batch: MicroBatch, railway: Railway) -> None:
    outcome = first_matching_label(
        {
            "negative_delay": LIVE_TRAIN_STATUS.out_of_bounds("delay_minutes"),
            "unknown_run": F.col("unknown_run"),
            "unknown_station": ~F.col("has_station"),
        },
        otherwise=LOADED,
    )
    store = batch.store
    periods = batch.periods(LIVE_TRAIN_STATUS)
    # Unknown runs are rare, so finding them first avoids a shuffle join of reports and schedules.
    scheduled_runs = _filter_runs_by_start(railway.keys("schedules"), periods)
    reported_runs = rename_run_columns(batch.rows).select(*RUN_KEY).distinct()
    unknown_runs = materialise(
        reported_runs.join(scheduled_runs, list(RUN_KEY), "left_anti")
    )
    validated = materialise(
        batch.rows.distinct()
        .transform(flag_among, "unknown_run", SCHEDULED_RUN_KEY, unknown_runs)
        .transform(flag_among, "has_station", ["station_id"], railway.keys("stations"))
        .select(*LIVE_TRAIN_STATUS.columns, outcome.alias("outcome"))
        .transform(drop_superseded)
    )
    key = list(LIVE_TRAIN_STATUS.key)
    report_order = F.struct(*REPORT_ORDER)
    existing = store.matching(LIVE_TRAIN_STATUS, validated.select(key), periods)
    updates = (
        validated.filter(F.col("outcome") == LOADED)
        .join(existing.select(*key, report_order.alias("stored")), key, "left")
        .filter(F.col("stored").isNull() | (report_order > F.col("stored")))
    )
    quarantine = LIVE_TRAIN_STATUS.quarantine
    rejected = store.unseen(
        quarantine, validated.filter(F.col("outcome") != LOADED), periods
    )
    merged = batch.upserted(LIVE_TRAIN_STATUS, updates)
    store.commit(
        replace_days={LIVE_TRAIN_STATUS: merged}, append={quarantine: rejected}
    )


def stream_train_positions(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track the last reported station, delay and expected arrival of each scheduled run.

    The worst delay is the maximum over all reports for the run, including superseded estimates.
    """
    railway = ParquetRailway(spark, source)
    store = TableStore(spark, output_dir)
    reports = railway.stream(
        "live_train_status", files_per_batch, *SCHEDULED_RUN_KEY, *_POSITION_COLUMNS
    )
    railway.verify("schedules")
    consume_stream(
        rename_run_columns(reports).withColumn(
            "delay_minutes", or_zero("delay_minutes")
        ),
        store,
        TRAIN_POSITIONS.name,
        lambda batch: _upsert_train_positions(batch, ParquetRailway(spark, source)),
        every,
    )
    return store.read(TRAIN_POSITIONS).drop("report_id")


def _upsert_train_positions(batch: MicroBatch, railway: Railway) -> None:
    reports = batch.rows.withColumn("worst_delay_minutes", F.col("delay_minutes"))
    periods = batch.periods(TRAIN_POSITIONS)
    existing = batch.store.matching(TRAIN_POSITIONS, reports.select(*RUN_KEY), periods)
    delay_seconds = F.col("delay_minutes").cast("bigint") * 60
    positions = (
        reports.unionByName(existing.drop("expected_end"))
        .groupBy(*RUN_KEY)
        .agg(
            F.max(F.struct(*_POSITION_COLUMNS)).alias("latest"),
            F.max("worst_delay_minutes").alias("worst_delay_minutes"),
        )
        .select(*RUN_KEY, "latest.*", "worst_delay_minutes")
        .join(
            _filter_runs_by_start(railway.rows("schedules", "ending_ts"), periods),
            list(RUN_KEY),
        )
        .withColumn("expected_end", plus_seconds(F.col("ending_ts"), delay_seconds))
    )
    batch.store.commit(
        replace_days={TRAIN_POSITIONS: batch.upserted(TRAIN_POSITIONS, positions)}
    )


def _filter_runs_by_start(runs: DataFrame, periods: Periods) -> DataFrame:
    """Return the runs that start within ``periods``, or all runs if no periods are given."""
    return runs.filter(in_periods("starting_ts", periods)) if periods else runs
