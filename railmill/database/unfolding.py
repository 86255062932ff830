"""Normalise the raw tables into the 25 database tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.database import catalog
from railmill.database.rules import Relation
from railmill.entities.runs import REPORT_ORDER
from railmill.operators.ranking import first_per_key, last_per_key
from railmill.sources.railway import Railway

# Tables whose rows map one-to-one to those of a raw table.
ONE_TO_ONE_SOURCES = {
    catalog.STATION: "stations",
    catalog.ROUTE: "routes",
    catalog.TRAIN: "trains",
    catalog.STAFF: "staff",
    catalog.REGISTERED_USER: "registered_users",
    catalog.SCHEDULE: "schedules",
    catalog.TICKETS: "tickets",
    catalog.PAYMENT: "payments",
    catalog.PASSENGER: "passengers",
    catalog.TICKET_REFUND: "ticket_refunds",
    catalog.MAINTENANCE_RECORD: "maintenance_records",
}

# Parent tables whose attributes are repeated on every child row of a raw table.
_PARENT_SOURCES = {
    catalog.ZONE: "stations",
    catalog.DIVISION: "stations",
    catalog.TRAIN_CLASS: "trains",
    catalog.LOCOMOTIVE: "trains",
    catalog.MAINTENANCE_SHED: "trains",
    catalog.DEPARTMENT: "staff",
}

# Parent tables that can also come from a reference table, the sole source of some columns.
_REFERENCE_SOURCES = {
    catalog.ZONE: "zones",
    catalog.DIVISION: "divisions",
    catalog.DEPARTMENT: "departments",
}
REFERENCE_ONLY_COLUMNS = (
    "zone_headquarters",
    "division_headquarters",
    "head_officer_title",
)

# Child tables nested as arrays in a raw table, and roles nested as structs in the staff table.
_ARRAY_SOURCES = {
    catalog.ROUTE_STATION: ("routes", "stops"),
    catalog.COACH: ("trains", "coaches"),
}
STAFF_ROLE_FIELDS = {
    catalog.TICKET_CHECKER: "checker",
    catalog.DRIVER: "driver",
    catalog.GUARD: "guard",
}


def get_raw_table_name(relation: Relation) -> str:
    """Return the name of the raw table that is the main source for ``relation``."""
    other_sources = {
        catalog.SEAT: "trains",
        catalog.MAINTENANCE_STAFF: "maintenance_records",
        catalog.LIVE_TRAIN_STATUS: "live_train_status",
        **dict.fromkeys(STAFF_ROLE_FIELDS, "staff"),
        **{child: table for child, (table, _) in _ARRAY_SOURCES.items()},
    }
    return (ONE_TO_ONE_SOURCES | _PARENT_SOURCES | _REFERENCE_SOURCES | other_sources)[
        relation
    ]


def get_candidate_rows(
    railway: Railway, relation: Relation, now: datetime | None, registers: bool = False
) -> DataFrame:
    """Extract a table's candidate rows from the raw data, with defaults as of ``now`` if given.

    Where a key can occur more than once, an added ``precedence`` column ranks the duplicates by
    ascending source id or array position. Status reports are not deduplicated. Seats are not in
    the raw tables; they are derived from the stored coaches. With ``registers``, zones, divisions
    and departments are read from their reference tables.
    """
    if registers and relation in _REFERENCE_SOURCES:
        rows = railway.rows(_REFERENCE_SOURCES[relation])
    elif relation in ONE_TO_ONE_SOURCES and relation.compact:
        rows = railway.whole(ONE_TO_ONE_SOURCES[relation])
    elif relation in ONE_TO_ONE_SOURCES:
        rows = railway.rows(ONE_TO_ONE_SOURCES[relation], *relation.columns)
    elif relation in _PARENT_SOURCES:
        children = railway.rows(_PARENT_SOURCES[relation])
        rows = children.withColumn("precedence", F.col(children.columns[0]))
        if "shed_id" in relation.columns:
            rows = rows.select("*", "shed.*")
        if relation is catalog.MAINTENANCE_SHED:
            rows = rows.filter(F.col("shed").isNotNull())
    elif relation in _ARRAY_SOURCES:
        table, array_column = _ARRAY_SOURCES[relation]
        exploded = F.posexplode(array_column).alias("precedence", "entry")
        rows = railway.rows(table).select("*", exploded).select("*", "entry.*")
    elif relation in STAFF_ROLE_FIELDS:
        role_field = STAFF_ROLE_FIELDS[relation]
        rows = (
            railway.rows("staff")
            .filter(F.col(role_field).isNotNull())
            .select("staff_id", f"{role_field}.*")
        )
    elif relation is catalog.MAINTENANCE_STAFF:
        rows = railway.rows("maintenance_records", "staff_ids")
        rows = rows.withColumn("staff_id", F.explode(F.array_distinct("staff_ids")))
    elif relation is catalog.LIVE_TRAIN_STATUS:
        rows = railway.delivered("live_train_status")
    else:
        raise ValueError(f"the raw tables do not hold {relation.name}")
    missing_columns = [name for name in relation.columns if name not in rows.columns]
    rows = rows.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
    rank_columns = ["precedence"] if "precedence" in rows.columns else []
    rows = rows.select(*relation.casts(), *rank_columns)
    return rows if now is None else relation.with_defaults(rows, now)


def get_normalised_rows(
    railway: Railway,
    relation: Relation,
    now: datetime | None = DEFAULT_NOW,
    registers: bool = False,
) -> DataFrame:
    """Return one row per non-null key: the first by precedence, or the latest status report."""
    rows = get_candidate_rows(railway, relation, now, registers).dropna(
        subset=list(relation.key)
    )
    if relation is catalog.LIVE_TRAIN_STATUS:
        return last_per_key(rows, relation.key, *REPORT_ORDER)
    if "precedence" in rows.columns:
        return first_per_key(rows, relation.key, "precedence").drop("precedence")
    return rows
