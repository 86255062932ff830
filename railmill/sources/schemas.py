"""Schema definitions for the raw tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its declared schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """The name, column types and key of a table.

    A table with an ``event_time`` is partitioned by the date of that column. A ``dense`` table
    holds rows exploded from arrays, which compress up to 100x. Spark underestimates its size
    regardless of row count, so joins must prevent it from being broadcast. A ``compact`` table
    is written with stronger compression.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...]
    event_time: str | None = None
    dense: bool = field(default=False, kw_only=True)
    compact: bool = field(default=False, kw_only=True)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def casts(self) -> list[Column]:
        """Return expressions that cast this table's columns to their declared types."""
        return [F.col(column).cast(dtype) for column, dtype in self.types.items()]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that lets Catalyst eliminate joins to it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))

    def verify(self, df: DataFrame) -> None:
        """Raise unless ``df`` has exactly the declared columns and types, in any order."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column}: expected {self.types.get(column, 'nothing')}, "
            f"found {actual_types.get(column, 'nothing')}"
            for column in {**self.types, **actual_types}
            if self.types.get(column) != actual_types.get(column)
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{self.name} differs in " + "; ".join(mismatches)
            )


# A run is one train journey, keyed by RUN_KEY in schedules and SCHEDULED_RUN_KEY in other tables.
RUN_KEY = ("train_id", "starting_ts")
SCHEDULED_RUN_KEY = ("schedule_train_id", "schedule_starting_ts")

STATIONS = Table(
    "stations",
    {
        "station_id": "string",
        "station_name": "string",
        "city": "string",
        "state_name": "string",
        "is_junction": "boolean",
        "division_id": "string",
        "division_name": "string",
        "zone_id": "string",
        "zone_name": "string",
    },
    key=("station_id",),
)

ROUTES = Table(
    "routes",
    {
        "route_id": "string",
        "route_name": "string",
        "total_distance": "decimal(10,2)",
        "stops": "array<struct<station_id:string,visiting_order:int,arrival_time:int,"
        "departure_time:int,halt_time:int,distance_from_source:decimal(10,2)>>",
    },
    key=("route_id",),
)

TRAINS = Table(
    "trains",
    {
        "train_id": "string",
        "train_name": "string",
        "train_type": "string",
        "train_status": "string",
        "route_id": "string",
        "total_coaches": "int",
        "base_fare": "decimal(10,2)",
        "class_id": "string",
        "class_name": "string",
        "class_multiplier": "decimal(6,2)",
        "loco_id": "string",
        "loco_class": "string",
        "shed": "struct<shed_id:string,shed_name:string,shed_type:string,division_id:string,"
        "capacity:int,inspection_flag:boolean>",
        "coaches": "array<struct<coach_code:string,coach_type:string,"
        "fare_multiplier:decimal(6,2),total_seats:int>>",
    },
    key=("train_id",),
)

STAFF = Table(
    "staff",
    {
        "staff_id": "string",
        "staff_name": "string",
        "staff_role": "string",
        "phone": "string",
        "email": "string",
        "salary": "decimal(12,2)",
        "dept_id": "string",
        "dept_name": "string",
        "zone_id": "string",
        "division_id": "string",
        "station_id": "string",
        "checker": "struct<station_id:string,fine_log:decimal(12,2)>",
        "driver": "struct<train_id:string,driving_license_no:string>",
        "guard": "struct<train_id:string,security_clearance:string>",
        "transfer_orders": "array<struct<ordered_at:timestamp_ntz,division_id:string,"
        "station_id:string>>",
    },
    key=("staff_id",),
)

REGISTERED_USERS = Table(
    "registered_users",
    {
        "user_id": "string",
        "user_name": "string",
        "email": "string",
        "password_hash": "string",
        "dob": "date",
        "address": "string",
        "phone": "string",
    },
    key=("user_id",),
)

SCHEDULES = Table(
    "schedules",
    {
        "train_id": "string",
        "starting_ts": "timestamp_ntz",
        "route_id": "string",
        "source_station_id": "string",
        "destination_station_id": "string",
        "running_time": "bigint",
        "ending_ts": "timestamp_ntz",
    },
    key=RUN_KEY,
)

TICKETS = Table(
    "tickets",
    {
        "pnr": "string",
        "user_id": "string",
        "transaction_id": "string",
        "boarding_station": "string",
        "destination_station": "string",
        "schedule_train_id": "string",
        "schedule_starting_ts": "timestamp_ntz",
        "passenger_count": "int",
        "booking_ts": "timestamp_ntz",
    },
    key=("pnr",),
)

PAYMENTS = Table(
    "payments",
    {
        "transaction_id": "string",
        "amount": "decimal(12,2)",
        "payment_method": "string",
        "payment_time": "timestamp_ntz",
    },
    key=("transaction_id",),
)

PASSENGERS = Table(
    "passengers",
    {
        "passenger_id": "string",
        "pnr": "string",
        "train_id": "string",
        "coach_code": "string",
        "seat_number": "string",
        "passenger_name": "string",
        "gender": "string",
        "dob": "date",
        "berth_pref": "string",
    },
    key=("passenger_id", "pnr"),
)

TICKET_REFUNDS = Table(
    "ticket_refunds",
    {
        "refund_id": "string",
        "pnr": "string",
        "reason_code": "string",
        "refund_amount": "decimal(12,2)",
        "refund_date": "date",
    },
    key=("refund_id",),
)

MAINTENANCE_RECORDS = Table(
    "maintenance_records",
    {
        "maintenance_id": "string",
        "train_id": "string",
        "maintenance_date": "date",
        "maintenance_type": "string",
        "work_notes": "string",
        "maintenance_status": "string",
        "staff_ids": "array<string>",
    },
    key=("maintenance_id",),
)

LIVE_TRAIN_STATUS = Table(
    "live_train_status",
    {
        "report_id": "bigint",
        "schedule_train_id": "string",
        "schedule_starting_ts": "timestamp_ntz",
        "station_id": "string",
        "delay_minutes": "int",
        "delay_reason": "string",
        "reported_time": "timestamp_ntz",
        "received_time": "timestamp_ntz",
        "live_status": "string",
    },
    key=("report_id",),
)

# Reference tables have unique keys.
REFERENCE_TABLES = {
    table.name: table for table in (STATIONS, ROUTES, TRAINS, STAFF, REGISTERED_USERS)
}

# Feeds have at-least-once delivery: rows with the same key are exact duplicates.
FEEDS = {
    table.name: table
    for table in (
        SCHEDULES,
        TICKETS,
        PAYMENTS,
        PASSENGERS,
        TICKET_REFUNDS,
        MAINTENANCE_RECORDS,
        LIVE_TRAIN_STATUS,
    )
}

RAW_TABLES = REFERENCE_TABLES | FEEDS

ZONES = Table(
    "zones",
    dict.fromkeys(["zone_id", "zone_name", "zone_headquarters"], "string"),
    ("zone_id",),
)

DIVISIONS = Table(
    "divisions",
    dict.fromkeys(
        ["division_id", "zone_id", "division_name", "division_headquarters"], "string"
    ),
    key=("division_id",),
)

DEPARTMENTS = Table(
    "departments",
    dict.fromkeys(
        ["dept_id", "dept_name", "description", "head_officer_title"], "string"
    ),
    key=("dept_id",),
)

# Optional source tables. They include parents that no station or employee references yet.
PARENT_REFERENCE_TABLES = {
    table.name: table for table in (ZONES, DIVISIONS, DEPARTMENTS)
}

SOURCE_TABLES = RAW_TABLES | PARENT_REFERENCE_TABLES

DELETE_REQUESTS = Table(
    "delete_requests",
    {
        "request_id": "bigint",
        **dict.fromkeys(["table_name", "key_1", "key_2", "key_3"], "string"),
        "key_ts": "timestamp_ntz",
    },
    key=("request_id",),
)
