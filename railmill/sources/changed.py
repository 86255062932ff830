"""Read the raw tables with the changes from a delete, purge or transfer applied."""

import os

from pyspark.sql import DataFrame, SparkSession

from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RAW_TABLES
from railmill.sources.store import TableStore


class OverlayRailway(Railway):
    """A source in which raw tables written to ``folder`` override the original tables."""

    def __init__(self, spark: SparkSession, source: Source, folder: str | os.PathLike):
        self._original = open_railway(spark, source)
        self._store = TableStore(spark, folder)
        self._changed = {
            name for name, table in RAW_TABLES.items() if table in self._store
        }
        if not self._changed:
            raise FileNotFoundError(f"{self._store.folder} holds no raw tables")
        origin = f"{self._original.origin} as changed in {self._store.folder}"
        super().__init__(spark, origin, self._original.repeating - self._changed)

    def delivered(self, name: str) -> DataFrame:
        if name in self._changed:
            return self._store.read(RAW_TABLES[name])
        return self._original.delivered(name)

    def has(self, name: str) -> bool:
        return name in self._changed or self._original.has(name)
