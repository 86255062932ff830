"""Aggregate the stream of delay reports into hourly statistics per station."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.functions.amounts import AMOUNT_TYPE, or_zero, ratio
from railmill.functions.times import start_of_hour
from railmill.sources.railway import ParquetRailway
from railmill.sources.schemas import LIVE_TRAIN_STATUS, Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore
from railmill.streaming.running import MAX_FILES_PER_BATCH, MicroBatch, consume_stream

HOURLY_DELAYS = Table(
    "hourly_delays",
    {
        "station_id": "string",
        "window_start": "timestamp_ntz",
        "reports": "bigint",
        "delayed_reports": "bigint",
        "max_delay_minutes": "int",
        "avg_delay_minutes": AMOUNT_TYPE,
        "total_delay_minutes": "bigint",
        "late_reports": "bigint",
    },
    key=("station_id", "window_start"),
    event_time="window_start",
)
SEEN_REPORTS = Table(
    "seen_reports",
    {"report_id": "bigint", "reported_time": "timestamp_ntz"},
    key=("report_id",),
    event_time="reported_time",
)
LATE_REPORTS = Table(
    "late_reports", LIVE_TRAIN_STATUS.types, ("report_id",), "reported_time"
)


def stream_station_delays(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    lateness: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Maintain delay statistics per station and clock hour from deduplicated reports.

    A report received more than ``lateness`` after its reported time is excluded from the
    statistics. It is written to the ``late_reports`` table and counted in the ``late_reports``
    column of the stored hourly table. Lateness is computed from the report's own timestamps, so
    it does not depend on micro-batch boundaries.
    """
    store = TableStore(spark, output_dir)
    reports = ParquetRailway(spark, source).stream("live_train_status", files_per_batch)
    is_late = F.col("received_time") > F.col("reported_time") + F.lit(lateness)
    hourly_stats = maintain_hourly_delays(reports, is_late, store, every).filter(
        F.col("reports") > 0
    )
    return hourly_stats.drop("total_delay_minutes", "late_reports")


def maintain_hourly_delays(
    reports: DataFrame,
    is_late: Column,
    store: TableStore,
    every: str | None,
    prefix: str = "",
) -> DataFrame:
    """Stream reports into the hourly, seen and late tables, adding ``prefix`` to their names."""
    hourly, seen, late_table = (
        replace(table, name=prefix + table.name)
        for table in (HOURLY_DELAYS, SEEN_REPORTS, LATE_REPORTS)
    )
    batch_handler = partial(
        _update_hourly_delays, hourly=hourly, seen=seen, set_aside=late_table
    )
    consume_stream(
        reports.withColumn("late", is_late), store, hourly.name, batch_handler, every
    )
    return store.read(hourly)


def _update_hourly_delays(
    batch: MicroBatch, hourly: Table, seen: Table, set_aside: Table
) -> None:
    store, key = batch.store, hourly.key
    periods = batch.periods(seen, margin=timedelta(hours=1))
    reports = batch.rows.select(
        "report_id", "reported_time", "station_id", "delay_minutes", "late"
    )
    new_reports = materialise(store.unseen(seen, reports.distinct(), periods))

    # Map each new report to the hourly schema so one aggregation merges it with existing totals.
    delay = F.when(~F.col("late"), or_zero("delay_minutes"))
    additive_metrics = {
        "reports": (~F.col("late")).cast("int"),
        "delayed_reports": (delay > 0).cast("int"),
        "total_delay_minutes": delay,
        "late_reports": F.col("late").cast("int"),
    }
    hour = start_of_hour(F.col("reported_time"))
    increments = new_reports.withColumns(
        {"window_start": hour, "max_delay_minutes": delay, **additive_metrics}
    )
    hourly_stats = (
        store.matching(hourly, increments.select(*key), periods)
        .unionByName(increments, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.max("max_delay_minutes").alias("max_delay_minutes"),
            *(F.sum(or_zero(name)).alias(name) for name in additive_metrics),
        )
        .withColumn(
            "avg_delay_minutes", ratio(F.col("total_delay_minutes"), F.col("reports"))
        )
    )
    late_reports = store.unseen(
        set_aside, batch.rows.filter("late").distinct(), periods
    )
    hourly_stats = batch.upserted(hourly, hourly_stats)
    store.commit(
        replace_days={hourly: hourly_stats},
        append={seen: new_reports, set_aside: late_reports},
    )
