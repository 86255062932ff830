"""Denormalise the database into the raw table schemas so that batch jobs can also run on it."""

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database import catalog
from railmill.database.rules import Relation
from railmill.database.unfolding import STAFF_ROLE_FIELDS, ONE_TO_ONE_SOURCES
from railmill.sources.railway import Railway
from railmill.sources.schemas import RAW_TABLES
from railmill.sources.store import TableStore


class DatabaseRailway(Railway):
    """A source backed by a built or imported database, including all committed changes.

    Its keys are unique, so jobs skip the deduplication shuffle that the raw feeds require.
    """

    def __init__(self, spark: SparkSession, database: str | os.PathLike | TableStore):
        self._store = (
            database
            if isinstance(database, TableStore)
            else open_database(spark, database)
        )
        super().__init__(spark, self._store.folder, repeating=())

    def delivered(self, name: str) -> DataFrame:
        return _denormalise_table(self._store, name, padded=False)

    def padded(self, name: str) -> DataFrame:
        return _denormalise_table(self._store, name, padded=True)


def open_database(
    spark: SparkSession,
    path: str | os.PathLike,
    required_tables: Iterable[Relation] | None = None,
) -> TableStore:
    """Open the store at ``path`` and check that it has ``required_tables`` (default: all 25)."""
    store = TableStore(spark, path)
    required_tables = (
        catalog.RELATIONS.values() if required_tables is None else required_tables
    )
    if missing := [table.name for table in required_tables if table not in store]:
        raise FileNotFoundError(f"{store.folder} lacks the tables {', '.join(missing)}")
    return store


def is_database(store: TableStore) -> bool:
    return all(table in store for table in catalog.RELATIONS.values())


def get_lookup_source(store: TableStore, incoming: Railway) -> Railway:
    """Return a load's foreign key lookup source: the store if a database, else ``incoming``."""
    return DatabaseRailway(store.spark, store) if is_database(store) else incoming


def _denormalise_table(store: TableStore, name: str, padded: bool) -> DataFrame:
    match name:
        case "stations":
            rows = store.read(catalog.STATION)
            rows = _join_parent(
                rows, store.read(catalog.DIVISION), "division_id", padded
            )
            rows = _join_parent(rows, store.read(catalog.ZONE), "zone_id", padded)
        case "routes":
            stop = F.struct(catalog.ROUTE_STATION.columns[1:])
            stops = store.read(catalog.ROUTE_STATION)
            rows = _nest_children(
                store.read(catalog.ROUTE), "route_id", "stops", stops, stop
            )
        case "trains":
            rows = _denormalise_trains(store, padded)
        case "staff":
            rows = _denormalise_staff(store, padded)
        case "maintenance_records":
            records = store.read(catalog.MAINTENANCE_RECORD)
            crews = store.read(catalog.MAINTENANCE_STAFF)
            rows = _nest_children(
                records, "maintenance_id", "staff_ids", crews, F.col("staff_id")
            )
        case "live_train_status":
            reports = store.read(catalog.LIVE_TRAIN_STATUS)
            rows = reports.withColumn("received_time", F.col("reported_time"))
        case _:
            rows = store.read(
                next(
                    table
                    for table, raw_name in ONE_TO_ONE_SOURCES.items()
                    if raw_name == name
                )
            )
    return rows.select(RAW_TABLES[name].casts())


def _denormalise_trains(store: TableStore, padded: bool) -> DataFrame:
    coach = F.struct(catalog.COACH.columns[1:])
    shed = F.struct(
        "shed_id",
        "shed_name",
        "shed_type",
        "division_id",
        "capacity",
        "inspection_flag",
    )
    sheds = store.read(catalog.MAINTENANCE_SHED).select("shed_id", shed.alias("shed"))
    return (
        store.read(catalog.TRAIN)
        .transform(
            _nest_children, "train_id", "coaches", store.read(catalog.COACH), coach
        )
        .join(store.read(catalog.TRAIN_CLASS), "class_id", "left")
        .transform(_join_parent, store.read(catalog.LOCOMOTIVE), "loco_id", padded)
        .transform(_join_parent, sheds, "shed_id", padded)
    )


def _denormalise_staff(store: TableStore, padded: bool) -> DataFrame:
    staff = store.read(catalog.STAFF).withColumn("transfer_orders", F.lit(None))
    for table, role_field in STAFF_ROLE_FIELDS.items():
        role_rows = store.read(table).select(
            "staff_id", F.struct(table.columns[1:]).alias(role_field)
        )
        staff = staff.join(role_rows, "staff_id", "left")
    return _join_parent(staff, store.read(catalog.DEPARTMENT), "dept_id", padded)


def _join_parent(
    rows: DataFrame, parents: DataFrame, key: str, padded: bool
) -> DataFrame:
    """Left join rows to their parents and, if ``padded``, append the unmatched parents.

    Uses a union because Spark cannot split skewed keys in a full outer join.
    """
    joined = rows.join(parents, key, "left")
    if not padded:
        return joined
    unmatched_parents = parents.join(rows.select(key).distinct(), key, "left_anti")
    return joined.unionByName(unmatched_parents, allowMissingColumns=True)


def _nest_children(
    rows: DataFrame, key: str, name: str, children: DataFrame, entry: Column
) -> DataFrame:
    """Add child rows (stops, coaches or crew) as a sorted array. Assumes few children per key."""
    child_arrays = children.groupBy(key).agg(
        F.sort_array(F.collect_list(entry)).alias(name)
    )
    return rows.join(child_arrays, key, "left").withColumn(
        name, F.coalesce(name, F.array())
    )
