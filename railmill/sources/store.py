"""A store of plain Parquet tables with multi-table commits.

``<folder>/<table>`` always holds the current rows, for Spark or any other reader. A booking spans
three tables, and a stream must commit its deduplication state together with its aggregates, but
Spark commits one table at a time. Each commit therefore writes all its files to a staging folder
and takes effect by renaming it to ``_steps/<number>``. The files are then moved into their tables;
an interrupted move is completed the next time the store is opened. Replaced folders are archived
in ``_retired`` and are not deleted.
"""

import os
from bisect import bisect
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.operators.concurrency import run_concurrently
from railmill.operators.sieve import BloomFilter, key_hash
from railmill.sources import files
from railmill.sources.periods import Periods, in_periods
from railmill.sources.schemas import Table
from railmill.sources.scratch import new_scratch_path, build_writer

Changes = Mapping[Table, DataFrame] | None
Folder = str | os.PathLike | None


class TableStore:
    """Parquet tables stored under ``folder``, which defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: Folder = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        # Commit versions are contiguous, so binary search finds the latest without listing them.
        self.version = (
            0 if self._is_free(1) else bisect(range(1, 10**8), False, key=self._is_free)
        )
        self._finish_step()

    def __contains__(self, table: Table) -> bool:
        return files.exists(self.spark, f"{self.folder}/{table.name}")

    def read(self, table: Table, periods: Periods = None) -> DataFrame:
        """Read a table, optionally filtered to ``periods``. A missing table is read as empty."""
        path = f"{self.folder}/{table.name}"
        paths = (
            [path]
            if periods is None
            else [f"{path}/day={period.day}" for period in periods]
        )
        if not (
            existing_paths := [
                folder for folder in paths if files.exists(self.spark, folder)
            ]
        ):
            return table.empty(self.spark)
        df = self.spark.read.schema(table.ddl).parquet(
            *existing_paths, recursiveFileLookup=True
        )
        return (
            df if periods is None else df.filter(in_periods(table.event_time, periods))
        )

    def matching(
        self, table: Table, keys: DataFrame, periods: Periods = None
    ) -> DataFrame:
        """Return the stored rows matching ``keys``, using a null-safe semi join on all its columns.

        An input batch is usually much smaller than the table. Filtering this way first lets Spark
        broadcast the batch's keys and only scan the table, which an outer or anti join would shuffle.
        """
        join_key = F.struct(keys.columns)
        lookup_keys = keys.distinct().select(join_key.alias("_wanted"))
        return self.read(table, periods).join(
            lookup_keys, join_key == F.col("_wanted"), "left_semi"
        )

    def counterparts(
        self, table: Table, rows: DataFrame, periods: Periods = None
    ) -> DataFrame:
        """Prefilter a table to the keys in ``rows`` for a join. May include false positives.

        For a dense table, neither the keys nor the rows are broadcast. It is prefiltered with a
        bounded-size Bloom filter on its first key column.
        """
        if not table.dense:
            return self.matching(table, rows.select(*table.key), periods)
        prefix_hash = key_hash(table.key[0])
        bloom_filter = BloomFilter(
            rows.select(table.key[0]).distinct().select(prefix_hash)
        )
        return bloom_filter.take(self.read(table, periods), prefix_hash).hint("merge")

    def unseen(
        self, table: Table, rows: DataFrame, periods: Periods = None
    ) -> DataFrame:
        """Return the subset of ``rows`` whose keys are not yet in the table."""
        if table not in self:
            return rows
        join_key = F.struct(*table.key)
        existing_keys = self.counterparts(table, rows, periods).select(
            join_key.alias("_stored")
        )
        return rows.join(existing_keys, join_key == F.col("_stored"), "left_anti")

    def commit(
        self,
        *,
        append: Changes = None,
        replace: Changes = None,
        replace_days: Changes = None,
    ) -> None:
        """Commit appends, full table overwrites and overwrites of the affected day partitions.

        If two writers start from the same version, only one succeeds. As with any overwrite,
        DataFrames that read from a replaced folder become invalid.
        """
        changes = {
            "append": append or {},
            "replace": replace or {},
            "days": replace_days or {},
        }
        writes = [
            (mode, *entry)
            for mode, tables in changes.items()
            for entry in tables.items()
        ]
        if not writes:
            return
        commit_path_parts = files.split_path(self._step(self.version + 1))
        with files.publishing(self.spark, *commit_path_parts) as staging_folder:

            def stage_write(number: int) -> None:
                mode, table, df = writes[number]
                path = f"{staging_folder}/{number:03}.{mode}.{table.name}"
                write_table(table, df.select(table.casts()), path)

            run_concurrently(self.spark, stage_write, range(len(writes)))
        self.version += 1
        self._finish_step()

    def _step(self, number: int) -> str:
        return f"{self.folder}/_steps/{number:08}"

    def _is_free(self, number: int) -> bool:
        return not files.exists(self.spark, self._step(number))

    def _finish_step(self) -> None:
        spark = self.spark
        commit_path = self._step(self.version)
        for entry in files.list_names(spark, commit_path):
            _, mode, name = entry.split(".", 2)
            staged_path = f"{commit_path}/{entry}"
            table_path = f"{self.folder}/{name}"
            retired_path = f"{self.folder}/_retired/{self.version:08}/{name}"
            if mode == "replace" or not files.exists(spark, table_path):
                files.swap_folder(spark, staged_path, table_path, retired_path)
            elif mode == "days":
                for day in files.list_names(spark, staged_path):
                    files.swap_folder(
                        spark,
                        f"{staged_path}/{day}",
                        f"{table_path}/{day}",
                        f"{retired_path}/{day}",
                    )
            else:
                files.merge_into(spark, staged_path, table_path)


def resolve_output_folder(spark: SparkSession, folder: Folder) -> str:
    """Return ``folder`` if given, otherwise a new path in the shared folder."""
    return (
        new_scratch_path(spark, "output")
        if folder is None
        else os.fspath(folder).rstrip("/")
    )


def write_table(table: Table, rows: DataFrame, path: str, *split_by: str) -> None:
    """Write rows to a new folder, partitioned by ``split_by`` and, for event-time tables, by day."""
    if table.event_time:
        # Rebalancing yields few files per day but still splits a skewed day across tasks.
        # Sorting by event time lets time-range reads skip Parquet pages.
        # Sorting by key clusters related rows, which improves compression.
        rows = rows.withColumn("day", F.col(table.event_time).cast("date"))
        split_by = (*split_by, "day")
        sort_columns = dict.fromkeys((*split_by, table.event_time, *table.key))
        rows = rows.hint("rebalance", *split_by).sortWithinPartitions(*sort_columns)
    build_writer(rows, table.compact).partitionBy(*split_by).parquet(path)
