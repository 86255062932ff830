"""Append locations, routes, rolling stock, staff and maintenance records to a database."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database.catalog import COACH, RELATIONS, SEAT
from railmill.database.enforcing import LOADED, validate_rows, compare_with_stored
from railmill.database.rules import Relation
from railmill.database.unfolding import get_normalised_rows, get_raw_table_name
from railmill.entities.stock import seats
from railmill.functions.labels import first_matching_label
from railmill.operators.combining import count_rows, sum_by_label, union_all
from railmill.operators.concurrency import run_concurrently
from railmill.sources.railway import Source, open_railway
from railmill.sources.schemas import PARENT_REFERENCE_TABLES
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

INPUT_TABLES = (
    *PARENT_REFERENCE_TABLES,
    "stations",
    "routes",
    "trains",
    "staff",
    "maintenance_records",
)

# Summary columns, mapped to a regex for the outcome prefixes they count.
OUTCOME_CATEGORIES = {
    "unchanged": "unchanged",
    "conflicting": "conflicting",
    "missing_value": "missing_",
    "bad_value": "too_long_|out_of_range_",
    "orphaned": "unknown_",
    "duplicate": "duplicate_",
    "loaded": LOADED,
}


def database_append(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Append a batch of locations, routes, trains, staff and maintenance records to a database.

    The batch may contain any of the raw tables zones, divisions, departments, stations, routes,
    trains, staff and maintenance_records. Existing rows are never updated: a row whose key already
    exists is 'unchanged' or 'conflicting'. New rows must satisfy all declared constraints. Foreign
    keys may reference existing or new rows, and existing rows take precedence on unique columns.
    Seats are generated for new coaches.

    Conflicting and rejected rows are written to ``<table>_quarantine`` with the reason. All tables
    are committed atomically, and an empty output directory is initialised as a new database.
    Returns the outcome counts per table.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    if not (input_names := [name for name in INPUT_TABLES if railway.has(name)]):
        raise FileNotFoundError(
            f"{railway.origin} has none of {', '.join(INPUT_TABLES)}"
        )
    railway.verify(*input_names)
    tables = [
        table
        for table in RELATIONS.values()
        if get_raw_table_name(table) in input_names
    ]
    validated: dict[Relation, DataFrame] = {}

    def filter_by_outcome(table: Relation, *outcomes: str) -> DataFrame:
        return validated[table].filter(F.col("outcome").isin(*outcomes)).drop("outcome")

    def get_parent_rows(parent: Relation) -> DataFrame:
        if parent is COACH:
            # Seats from a conflicting coach must not be added to the existing coach.
            return filter_by_outcome(COACH, LOADED, "unchanged")
        existing = store.read(parent)
        return (
            existing.unionByName(filter_by_outcome(parent, LOADED))
            if parent in tables
            else existing
        )

    def validate_table(table: Relation) -> None:
        if table is SEAT:
            df = seats(validated[COACH])
        else:
            df = get_normalised_rows(railway, table, now=None, registers=True)
        df = table.with_defaults(compare_with_stored(df, table, store), now)
        outcome = first_matching_label(
            {"conflicting": F.col("conflicting"), "unchanged": F.col("stored")}
        )
        df = materialise(df.select(*table.columns, outcome.alias("outcome")))
        validated[table] = materialise(
            validate_rows(df, table, get_parent_rows, store.read(table))
        )

    with workspace(spark) as keep_result:
        run_concurrently(
            spark,
            validate_table,
            tables,
            after=lambda table: set(table.parents) & set(tables),
        )
        counts_before = count_rows(
            {t.name: store.read(t) for t in tables}, "table_name", "rows_before"
        )
        counts = materialise(
            _count_outcomes(validated).join(counts_before, "table_name")
        )

        counts_by_table = {row["table_name"]: row for row in counts.collect()}
        missing_tables = (table for table in RELATIONS.values() if table not in store)
        to_append = {table: table.empty(spark) for table in missing_tables}
        for table in tables:
            if counts_by_table[table.name]["loaded"]:
                to_append[table] = filter_by_outcome(table, LOADED)
            if any(
                counts_by_table[table.name][name]
                for name in OUTCOME_CATEGORIES.keys() - {"unchanged", "loaded"}
            ):
                rejected = validated[table].filter(
                    ~F.col("outcome").isin(LOADED, "unchanged")
                )
                to_append[table.quarantine] = store.unseen(table.quarantine, rejected)
        store.commit(append=to_append)

        counts_after = count_rows(
            {t.name: store.read(t) for t in tables}, "table_name", "rows_after"
        )
        summary = counts.join(counts_after, "table_name")
        return keep_result(
            summary.select(
                "table_name", "rows_before", *OUTCOME_CATEGORIES, "rows_after"
            )
        )


def _count_outcomes(validated: dict[Relation, DataFrame]) -> DataFrame:
    outcomes = union_all(
        df.select(F.lit(table.name).alias("table_name"), "outcome")
        for table, df in validated.items()
    )
    category_counts = (
        F.when(F.col("outcome").rlike(f"^({prefix})"), F.col("count"))
        .otherwise(0)
        .alias(name)
        for name, prefix in OUTCOME_CATEGORIES.items()
    )
    counts = (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .select("table_name", *category_counts)
    )
    return sum_by_label(counts, "table_name", (table.name for table in validated))
