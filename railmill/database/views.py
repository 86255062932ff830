"""Query the database with Spark SQL."""

import os

from pyspark.sql import SparkSession

from railmill.database.catalog import RELATIONS
from railmill.database.exports import EXPORT_NAMES
from railmill.database.folding import open_database


def create_views(
    spark: SparkSession, path: str | os.PathLike, *, export_names: bool = False
) -> None:
    """Register each table's current snapshot as a temporary view, excluding secret columns.

    With ``export_names``, the views use the column names of the SQL database that the tables
    were imported from.
    """
    store = open_database(spark, path)
    for name, relation in RELATIONS.items():
        rows = store.read(relation).drop(*relation.secrets)
        rows.withColumnsRenamed(
            EXPORT_NAMES if export_names else {}
        ).createOrReplaceTempView(name)
