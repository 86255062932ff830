"""Build the normalised database from the raw tables or from CSV exports, and export it.

A table is written as soon as its parent tables exist. It is published as
``<output_dir>/<table>`` only when it is complete, and a rerun writes only the missing tables.
"""

from collections.abc import Callable, Collection
from datetime import datetime
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database import catalog
from railmill.database.enforcing import LOADED, validate_rows
from railmill.database.exports import read_export
from railmill.database.folding import open_database
from railmill.database.rules import Relation
from railmill.database.unfolding import (
    REFERENCE_ONLY_COLUMNS,
    get_candidate_rows,
    get_normalised_rows,
)
from railmill.entities.stock import seats
from railmill.functions.rows import fingerprint
from railmill.operators.combining import count_rows
from railmill.operators.concurrency import run_concurrently
from railmill.plans.outputs import claim_output, count_published
from railmill.sources import files
from railmill.sources.railway import Source, open_railway
from railmill.sources.schemas import RAW_TABLES, SOURCE_TABLES
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore, write_table
from railmill.sources.text import read_csv_records, write_csv


def database_build(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    registers: bool = False,
) -> DataFrame:
    """Write the 25 normalised tables, deduplicated by key, and return their row counts.

    Null booking, payment, refund and maintenance times default to ``now``, and null delays to
    zero. No other constraint is enforced, so the audits can still detect violations. With
    ``registers``, zones, divisions and departments are read from the raw reference tables of those
    names; otherwise they are derived from the station and staff records.
    """
    railway = open_railway(spark, source)
    railway.verify(*(SOURCE_TABLES if registers else RAW_TABLES))

    def build_table(store: TableStore, relation: Relation) -> None:
        with workspace(spark), files.publishing(
            spark, store.folder, relation.name
        ) as staging_dir:
            if relation is catalog.SEAT:
                df = seats(store.read(catalog.COACH))
            else:
                df = get_normalised_rows(railway, relation, now, registers)
            write_table(relation, df, staging_dir)

    folder = claim_output(
        spark, output_dir, "database_build", railway.origin, now, registers
    )
    _write_missing_tables(spark, folder, build_table)
    return count_published(spark, folder, catalog.RELATIONS, "table_name")


def constrained_database_load(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    registers: bool = False,
) -> DataFrame:
    """Write the 25 tables with all constraints enforced; return loaded and quarantined row counts.

    A row that violates a constraint goes to ``<output_dir>/quarantine/<table>/outcome=<rule>``.
    Foreign keys are checked against the loaded rows, so rejections cascade to dependent rows.
    A status report superseded by a later valid one is excluded from both counts.
    ``registers`` is as in ``database_build``. Without the reference tables there is no source for
    headquarters or department heads, so those three columns stay null.
    """
    railway = open_railway(spark, source)
    railway.verify(*(SOURCE_TABLES if registers else RAW_TABLES))

    def get_candidates(store: TableStore, relation: Relation) -> DataFrame:
        if relation is catalog.SEAT:
            return seats(store.read(catalog.COACH))
        return get_candidate_rows(railway, relation, now, registers)

    settings = railway.origin, now, registers
    folder = claim_output(spark, output_dir, "constrained_database_load", *settings)
    return _load_with_constraints(
        spark, folder, get_candidates, () if registers else REFERENCE_ONLY_COLUMNS
    )


def database_import(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Import a SQL database from one ``<table>.csv`` per table, enforcing all constraints.

    Each may be a file or a directory, as written by ``COPY ... WITH (FORMAT csv, HEADER)`` or by
    ``database_export``. Invalid rows are quarantined as in ``constrained_database_load``. The raw
    text of 'malformed' rows goes to ``<output_dir>/quarantine/<table>.lines`` for repair, unless
    the table has sensitive columns.
    """

    def read_source_table(relation: Relation) -> DataFrame:
        return read_export(spark, f"{source}/{relation.name}.csv", relation)

    def get_candidates(_store: TableStore, relation: Relation) -> DataFrame:
        outcome = F.when(F.col("unparsed").isNotNull(), "malformed").alias("outcome")
        df = materialise(
            read_source_table(relation).select(*relation.columns, outcome), compact=True
        )
        # Input files are unordered, so a row fingerprint breaks ties between duplicate keys.
        return relation.with_defaults(df, now).withColumn(
            "precedence", fingerprint(relation)
        )

    folder = claim_output(spark, output_dir, "database_import", source, now)
    counts = _load_with_constraints(spark, folder, get_candidates)
    quarantine_dir = f"{folder}/quarantine"
    for name, relation in catalog.RELATIONS.items():
        needs_raw_lines = not relation.secrets and files.exists(
            spark, f"{quarantine_dir}/{name}/outcome=malformed"
        )
        if needs_raw_lines and not files.exists(
            spark, f"{quarantine_dir}/{name}.lines"
        ):
            with files.publishing(
                spark, quarantine_dir, f"{name}.lines"
            ) as staging_dir:
                read_source_table(relation).select("unparsed").dropna().write.text(
                    staging_dir
                )
    return counts


def database_export(
    spark: SparkSession,
    source: str,
    *,
    output_dir: Folder = None,
    compression: str | None = None,
) -> DataFrame:
    """Export each table of the database at ``source`` as ``<table>.csv`` and return row counts.

    ``compression`` is an optional codec such as 'gzip'; ``database_import`` reads either form.
    """
    store = open_database(spark, source)
    folder = claim_output(
        spark, output_dir, "database_export", store.folder, store.version
    )
    tables = {
        name: store.read(relation) for name, relation in catalog.RELATIONS.items()
    }

    def export_table(name: str) -> None:
        with files.publishing(spark, folder, f"{name}.csv") as staging_dir:
            write_csv(tables[name], staging_dir, compression)

    published = files.list_names(spark, folder)
    run_concurrently(
        spark, export_table, [name for name in tables if f"{name}.csv" not in published]
    )
    exported = run_concurrently(
        spark, lambda name: read_csv_records(spark, f"{folder}/{name}.csv"), tables
    )
    return count_rows(dict(zip(tables, exported, strict=True)), "table_name")


def _load_with_constraints(
    spark: SparkSession,
    folder: str,
    candidates: Callable[[TableStore, Relation], DataFrame],
    may_lack: Collection[str] = (),
) -> DataFrame:
    def load_table(store: TableStore, relation: Relation) -> None:
        with workspace(spark), files.temporary_folder(spark, folder) as temp_dir:
            validated = validate_rows(
                candidates(store, relation), relation, store.read, None, may_lack
            )
            _publish_validated(store, relation, validated, f"{temp_dir}/checked")

    _write_missing_tables(spark, folder, load_table)
    names, label_col = catalog.RELATIONS, "table_name"
    loaded_counts = count_published(spark, folder, names, label_col, "loaded_rows")
    quarantined_counts = count_published(
        spark, f"{folder}/quarantine", names, label_col, "quarantined_rows"
    )
    return loaded_counts.join(quarantined_counts, label_col)


def _write_missing_tables(
    spark: SparkSession, folder: str, write: Callable[[TableStore, Relation], None]
) -> None:
    store = TableStore(spark, folder)

    def write_if_missing(relation: Relation) -> None:
        if relation not in store:
            write(store, relation)

    run_concurrently(
        spark, write_if_missing, catalog.RELATIONS.values(), after=attrgetter("parents")
    )


def _publish_validated(
    store: TableStore, relation: Relation, validated: DataFrame, staging_dir: str
) -> None:
    """Stage valid and rejected rows in one pass, then move them to the table and quarantine paths.

    The table is published last, because a rerun treats it as the completion marker for both.
    """
    spark = store.spark
    for column in relation.secrets:
        validated = validated.withColumn(
            column, F.when(F.col("outcome") == LOADED, F.col(column))
        )
    write_table(relation, validated, staging_dir, "outcome")

    loaded_dir = f"{staging_dir}-{LOADED}"
    quarantine_dir = f"{store.folder}/quarantine/{relation.name}"
    if files.exists(spark, f"{staging_dir}/outcome={LOADED}"):
        files.rename(spark, f"{staging_dir}/outcome={LOADED}", loaded_dir)
    else:
        write_table(relation, relation.empty(spark), loaded_dir)
    if not files.exists(spark, quarantine_dir):
        files.rename(spark, staging_dir, quarantine_dir)
    files.rename(spark, loaded_dir, f"{store.folder}/{relation.name}")
