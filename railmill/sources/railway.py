"""A common interface for reading the raw tables from any source."""

import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.operators.concurrency import run_concurrently
from railmill.operators.sieve import drop_duplicate_rows
from railmill.sources import files
from railmill.sources.schemas import FEEDS, RAW_TABLES, SOURCE_TABLES

# Metadata column holding each streamed row's feed, source file and null bitmask.
ORIGIN_COLUMN = "_origin"


class Railway(ABC):
    """Base class for reading the twelve raw tables of a railway."""

    def __init__(self, spark: SparkSession, origin: str, repeating: Collection[str]):
        self.spark = spark
        self.origin = origin
        self.repeating = frozenset(repeating)

    @abstractmethod
    def delivered(self, name: str) -> DataFrame:
        """Read a table without deduplication. Use where duplicates cannot affect the result."""

    def rows(
        self, name: str, *columns: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a deduplicated table with its key and the given columns (by default, all).

        Deduplication follows the projection, so only the selected columns are shuffled, partial
        aggregation drops duplicates before the shuffle, and later filters are still pushed down.
        If ``among`` is given, the table is first semi-joined to it on all of its columns.
        """
        table = SOURCE_TABLES[name]
        selected_columns = (
            dict.fromkeys((*table.key, *columns)) if columns else table.columns
        )
        df = self.delivered(name).select(*selected_columns)
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        return df.distinct() if name in self.repeating else df

    def whole(self, name: str) -> DataFrame:
        """Return the full deduplicated table, for jobs that may scan it repeatedly.

        Unlike :meth:`rows`, this finds duplicates eagerly, and reading the result needs no shuffle.
        """
        table = SOURCE_TABLES[name]
        df = self.delivered(name).select(table.columns)
        return drop_duplicate_rows(df, table.key) if name in self.repeating else df

    def shared(
        self,
        standalone_df: DataFrame,
        build_shared: Callable[["Railway"], DataFrame],
        select_subset: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return an intermediate result shared by several reports.

        A report run on its own uses ``standalone_df``. When reports run together, ``build_shared``
        is computed once and each gets the same rows from its result, via ``select_subset`` if given.
        """
        return standalone_df

    def padded(self, name: str) -> DataFrame:
        """Return a reference table plus a null-padded row for each unreferenced parent.

        Raw tables cannot represent a division without stations, a department without staff, or a
        locomotive or shed without trains, but a database can.
        """
        return self.rows(name)

    def keys(self, name: str) -> DataFrame:
        """Return the distinct keys of a table."""
        return self.rows(name, *SOURCE_TABLES[name].key)

    def has(self, name: str) -> bool:
        """Return whether the source contains a table; an input batch may omit some tables."""
        return name in RAW_TABLES

    def verify(self, *names: str) -> None:
        """Validate the named tables (by default, all) against their declared schemas."""
        names = names or tuple(RAW_TABLES)
        for name, df in zip(
            names, run_concurrently(self.spark, self._as_found, names), strict=True
        ):
            SOURCE_TABLES[name].verify(df)

    def _as_found(self, name: str) -> DataFrame:
        return self.delivered(name)


class ParquetRailway(Railway):
    """A source folder with one ``<table>.parquet`` file or subfolder per raw table.

    Files are read with the declared schema, so missing columns are read as null. With
    ``strict``, each table's schema is validated on first read, at the cost of one small Spark job.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, *, strict: bool = False
    ):
        self.folder = os.fspath(folder).rstrip("/")
        super().__init__(spark, self.folder, repeating=FEEDS)
        self._strict = strict
        self._opened: dict[str, DataFrame] = {}

    def delivered(self, name: str) -> DataFrame:
        # Reuse the first file listing so all steps of a job see the same snapshot of a growing feed.
        if name not in self._opened:
            if self._strict:
                self.verify(name)
            reader = self.spark.read.schema(SOURCE_TABLES[name].ddl)
            self._opened.setdefault(
                name, reader.parquet(f"{self.folder}/{name}.parquet")
            )
        return self._opened[name]

    def has(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int, *columns: str) -> DataFrame:
        """Read a feed, or the given columns of it, as a file stream and add ``ORIGIN_COLUMN``."""
        reader = self.spark.readStream.schema(FEEDS[name].ddl)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        columns = columns or FEEDS[name].columns
        null_mask = sum(
            F.isnull(column).cast("int") * 2**bit for bit, column in enumerate(columns)
        )
        origin = F.struct(
            F.lit(name).alias("feed"), "_metadata.file_path", null_mask.alias("nulls")
        )
        # The file stream source only accepts a single file if its path is a glob pattern.
        df = reader.parquet(f"{self.folder}/{{{name}.parquet}}")
        return df.select(*columns, origin.alias(ORIGIN_COLUMN))

    def _as_found(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


class DataFrameRailway(Railway):
    """A source backed by DataFrames. Only the tables that a job reads are required."""

    def __init__(
        self,
        spark: SparkSession,
        dataframes: Mapping[str, DataFrame],
        repeating: Collection[str] = tuple(FEEDS),
    ):
        super().__init__(spark, "DataFrames", repeating)
        self._frames = dataframes

    def delivered(self, name: str) -> DataFrame:
        return self._frames[name]

    def has(self, name: str) -> bool:
        return name in self._frames


Source = str | os.PathLike | Mapping[str, DataFrame] | Railway


def open_railway(spark: SparkSession, source: Source) -> Railway:
    """Resolve a job's ``source`` argument to a :class:`Railway`."""
    if isinstance(source, Railway):
        return source
    if isinstance(source, Mapping):
        return DataFrameRailway(spark, source)
    return ParquetRailway(spark, source)
