"""Hourly delay aggregates flagged once final, for consumers that cannot handle updates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.functions.times import start_of_hour, timestamp
from railmill.sources.railway import ParquetRailway
from railmill.sources.store import Folder, TableStore
from railmill.streaming.running import MAX_FILES_PER_BATCH
from railmill.streaming.station_delays import maintain_hourly_delays


def stream_closed_delay_hours(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    files_per_batch: int = MAX_FILES_PER_BATCH,
    every: str | None = None,
    lateness: timedelta = timedelta(hours=2),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Aggregate all reports by station and hourly window, and flag the windows that are final.

    A window closes ``lateness`` after it ends. Reports received from then on do not affect its
    delay metrics: they are stored in ``closing_late_reports`` and counted in ``late_reports``.
    ``closed`` indicates whether the window had closed by ``now``, the time up to which the feed is
    complete. Only ``now`` closes windows, so a report with a bad timestamp affects no other report.
    """
    close_offset = F.lit(timedelta(hours=1) + lateness)
    is_late = (
        F.col("received_time") >= start_of_hour(F.col("reported_time")) + close_offset
    )
    reports = ParquetRailway(spark, source).stream("live_train_status", files_per_batch)
    hourly_delays = maintain_hourly_delays(
        reports, is_late, TableStore(spark, output_dir), every, prefix="closing_"
    )
    is_closed = F.col("window_start") + close_offset <= timestamp(now)
    return hourly_delays.drop("total_delay_minutes").withColumn("closed", is_closed)
