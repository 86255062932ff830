"""Run streaming queries that write micro-batches to a table store."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from railmill.operators.concurrency import run_concurrently
from railmill.sources.periods import Periods, get_covering_periods
from railmill.sources.railway import ORIGIN_COLUMN
from railmill.sources.schemas import FEEDS, Table
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import TableStore

# Process a backlog in bounded batches so that an interruption loses little progress.
MAX_FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and their target store."""

    rows: DataFrame
    store: TableStore

    def periods(self, table: Table, margin: timedelta = timedelta(0)) -> Periods:
        """Return the event-time periods covering the batch, or None if the table does not exist."""
        return (
            get_covering_periods(self.rows, table.event_time, margin)
            if table in self.store
            else None
        )

    def upserted(
        self, table: Table, updates: DataFrame, displaced: DataFrame | None = None
    ) -> DataFrame:
        """Return the full contents of the days covered by ``updates`` after upserting them.

        Existing rows are dropped if their key is in ``displaced``, which defaults to ``updates``.
        """
        updates = updates.select(table.casts())
        if table not in self.store:
            return updates
        updates, key = materialise(updates), F.struct(*table.key)
        days = [
            period.whole_day()
            for period in get_covering_periods(updates, table.event_time)
        ]
        delete_keys = (updates if displaced is None else displaced).select(
            key.alias("_gone")
        )
        retained = self.store.read(table, days).join(
            delete_keys, key == F.col("_gone"), "left_anti"
        )
        return retained.unionByName(updates)


def consume_stream(
    stream: DataFrame,
    store: TableStore,
    checkpoint_name: str,
    batch_handler: Callable[[MicroBatch], None],
    trigger_interval: str | None,
) -> None:
    """Call ``batch_handler`` on each micro-batch, resuming from the store's named checkpoint.

    Process the available files and return, or run until stopped if ``trigger_interval`` is set.
    If a file is missing a stream column, the query fails before any of that batch is written.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _validate_file_schemas(batch_df)
        with workspace(store.spark):
            batch_handler(MicroBatch(batch_df.drop(ORIGIN_COLUMN), store))

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{checkpoint_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _validate_file_schemas(batch_df: DataFrame) -> None:
    """Check the batch's source files for missing columns.

    A missing column reads as null, so only files with an all-null column are opened.
    """
    spark = batch_df.sparkSession
    per_file = batch_df.select(f"{ORIGIN_COLUMN}.*").groupBy("feed", "file_path")
    candidate_files = per_file.agg(F.bit_and("nulls").alias("nulls")).filter(
        F.col("nulls") != 0
    )

    def validate_file(file: Row) -> None:
        FEEDS[file.feed].verify(spark.read.parquet(unquote(file.file_path)))

    run_concurrently(spark, validate_file, candidate_files.collect())
