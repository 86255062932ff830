"""Audits of keys, foreign keys, nulls and value bounds.

Each audit returns one row per rule, including rules with no findings. Rules are named after the
column path they check. Detailed findings are written to ``output_dir``.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database import catalog
from railmill.functions.rows import any_null, as_json, fingerprint
from railmill.operators.combining import sum_by_label, union_all
from railmill.operators.joins import flag_among
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import FEEDS, RAW_TABLES, SCHEDULED_RUN_KEY, Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore

# Values that should be unique.
KEY_RULES = (
    "routes.route_name",
    "trains.loco_id",
    "staff.email",
    "staff.phone",
    "staff.driver.driving_license_no",
    "registered_users.email",
    "registered_users.phone",
    "schedules.key",
    "tickets.pnr",
    "tickets.transaction_id",
    "payments.transaction_id",
    "passengers.key",
    "ticket_refunds.refund_id",
    "maintenance_records.maintenance_id",
    "live_train_status.key",
)

# Foreign keys, mapped to the table they reference.
FOREIGN_KEY_RULES = {
    "routes.stops.station_id": "stations",
    "trains.route_id": "routes",
    "staff.station_id": "stations",
    "staff.checker.station_id": "stations",
    "staff.driver.train_id": "trains",
    "staff.guard.train_id": "trains",
    "schedules.train_id": "trains",
    "schedules.route_id": "routes",
    "schedules.source_station_id": "stations",
    "schedules.destination_station_id": "stations",
    "tickets.boarding_station": "stations",
    "tickets.destination_station": "stations",
    "tickets.user_id": "registered_users",
    "tickets.transaction_id": "payments",
    "tickets.run": "schedules",
    "passengers.train_id": "trains",
    "passengers.pnr": "tickets",
    "ticket_refunds.pnr": "tickets",
    "maintenance_records.train_id": "trains",
    "maintenance_records.staff_ids": "staff",
    "live_train_status.station_id": "stations",
    "live_train_status.run": "schedules",
}

# Columns with a lower bound or maximum length, mapped to the table that declares the constraint.
BOUND_RULES = {
    "routes.total_distance": catalog.ROUTE,
    "routes.stops.distance_from_source": catalog.ROUTE_STATION,
    "trains.total_coaches": catalog.TRAIN,
    "trains.base_fare": catalog.TRAIN,
    "trains.class_multiplier": catalog.TRAIN_CLASS,
    "trains.shed.capacity": catalog.MAINTENANCE_SHED,
    "trains.coaches.total_seats": catalog.COACH,
    "trains.coaches.fare_multiplier": catalog.COACH,
    "staff.staff_name": catalog.STAFF,
    "staff.salary": catalog.STAFF,
    "staff.checker.fine_log": catalog.TICKET_CHECKER,
    "registered_users.user_name": catalog.REGISTERED_USER,
    "registered_users.phone": catalog.REGISTERED_USER,
    "tickets.pnr": catalog.TICKETS,
    "tickets.passenger_count": catalog.TICKETS,
    "payments.amount": catalog.PAYMENT,
    "payments.payment_method": catalog.PAYMENT,
    "passengers.passenger_name": catalog.PASSENGER,
    "ticket_refunds.reason_code": catalog.TICKET_REFUND,
    "ticket_refunds.refund_amount": catalog.TICKET_REFUND,
    "live_train_status.delay_minutes": catalog.LIVE_TRAIN_STATUS,
    "live_train_status.live_status": catalog.LIVE_TRAIN_STATUS,
}

# Columns that are nullable or get a default value on load. All others are required.
NULL_RULES = {
    "stations.is_junction": "optional",
    "trains.shed": "optional",
    "staff.station_id": "optional",
    "staff.checker": "optional",
    "staff.driver": "optional",
    "staff.guard": "optional",
    "staff.transfer_orders": "optional",
    "schedules.running_time": "optional",
    "schedules.ending_ts": "optional",
    "tickets.booking_ts": "defaulted",
    "payments.payment_time": "defaulted",
    "passengers.berth_pref": "optional",
    "ticket_refunds.refund_date": "defaulted",
    "maintenance_records.maintenance_date": "defaulted",
    "maintenance_records.work_notes": "optional",
    "maintenance_records.staff_ids": "optional",
    "live_train_status.delay_minutes": "defaulted",
    "live_train_status.delay_reason": "optional",
}

# Key columns of the rules that check a composite key.
_COMPOSITE_KEYS = {
    "schedules.key": catalog.SCHEDULE.key,
    "passengers.key": catalog.PASSENGER.key,
    "live_train_status.key": catalog.LIVE_TRAIN_STATUS.key,
    "tickets.run": SCHEDULED_RUN_KEY,
    "live_train_status.run": SCHEDULED_RUN_KEY,
}

DUPLICATE_KEYS = Table(
    "repeated_keys",
    {
        "rule_name": "string",
        "value": "string",
        "row_count": "bigint",
        "conflicting": "boolean",
    },
    key=("rule_name", "value"),
)
_FINDING_COLUMN_TYPES = {
    "rule_name": "string",
    "row_key": "string",
    "value": "string",
    "occurrences": "bigint",
}
ORPHANS = Table("orphans", _FINDING_COLUMN_TYPES, key=("rule_name", "row_key", "value"))
VIOLATIONS = Table(
    "violations", _FINDING_COLUMN_TYPES, key=("rule_name", "row_key", "value")
)


def key_audit(
    spark: SparkSession, source: Source, *, output_dir: Folder = None
) -> DataFrame:
    """Count duplicate primary and unique keys, distinguishing exact duplicates from conflicts."""
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    store.commit(
        replace={
            DUPLICATE_KEYS: union_all(
                _find_duplicate_keys(railway, rule) for rule in KEY_RULES
            )
        }
    )
    metrics = store.read(DUPLICATE_KEYS).select(
        "rule_name",
        F.lit(1).alias("repeated_keys"),
        (F.col("row_count") - 1).alias("surplus_rows"),
        F.col("conflicting").cast("int").alias("conflicting_keys"),
    )
    return sum_by_label(metrics, "rule_name", KEY_RULES)


def reference_audit(
    spark: SparkSession, source: Source, *, output_dir: Folder = None
) -> DataFrame:
    """Count orphaned foreign keys. Null keys are not checked."""
    railway = open_railway(spark, source)
    scan_counts = []
    for table, df, rule_columns in _group_rules_by_scan(
        railway, FOREIGN_KEY_RULES, once_per_list=True
    ):
        fail_conditions = {}
        for rule, columns in rule_columns.items():
            flag = f"known_{len(fail_conditions)}"
            df = flag_among(df, flag, columns, railway.keys(FOREIGN_KEY_RULES[rule]))
            fail_conditions[rule] = ~F.col(flag)
        scan_counts.append(_count_rule_values(table, df, rule_columns, fail_conditions))
    return _write_and_summarise_findings(
        TableStore(spark, output_dir), ORPHANS, scan_counts, FOREIGN_KEY_RULES
    )


def check_audit(
    spark: SparkSession, source: Source, *, output_dir: Folder = None
) -> DataFrame:
    """Count the values that are out of range or too long. Nulls are not checked."""
    railway = open_railway(spark, source)
    scan_counts = []
    for table, df, rule_columns in _group_rules_by_scan(
        railway, BOUND_RULES, once_per_list=False
    ):
        fail_conditions = {
            rule: BOUND_RULES[rule]
            .fields[rule.rpartition(".")[2]]
            .out_of_bounds(F.col(column))
            for rule, (column,) in rule_columns.items()
        }
        scan_counts.append(_count_rule_values(table, df, rule_columns, fail_conditions))
    return _write_and_summarise_findings(
        TableStore(spark, output_dir), VIOLATIONS, scan_counts, BOUND_RULES
    )


def null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls per column in one scan per table, and flag required columns that have nulls."""
    railway = open_railway(spark, source)

    def count_nulls(table: Table) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("total_rows"),
                (F.count("*") - F.count(column)).alias("null_rows"),
                F.lit(NULL_RULES.get(f"{table.name}.{column}", "required")).alias(
                    "null_rule"
                ),
            )
            for column in table.columns
        )
        null_counts = railway.delivered(table.name).agg(
            F.array(*column_stats).alias("columns")
        )
        return null_counts.select(F.inline("columns"))

    is_violated = (F.col("null_rule") == "required") & (F.col("null_rows") > 0)
    return union_all(map(count_nulls, RAW_TABLES.values())).withColumn(
        "violated", is_violated
    )


def _resolve_rule(rule: str) -> tuple[Table, tuple[str, ...]]:
    """Return the table and column paths that a rule checks."""
    table_name, _, path = rule.partition(".")
    return RAW_TABLES[table_name], _COMPOSITE_KEYS.get(rule, (path,))


def _columns_to_string(columns: Iterable[str]) -> Column:
    first, *rest = columns
    return as_json(first, *rest) if rest else F.col(first).cast("string")


def _find_duplicate_keys(railway: Railway, rule: str) -> DataFrame:
    table, paths = _resolve_rule(rule)
    # Reference tables have unique primary keys, so their other columns need not be read.
    row_hash = fingerprint(table) if table.name in FEEDS else F.xxhash64(*table.key)
    df = railway.delivered(table.name).select(*paths, row_hash.alias("content"))
    key_columns = df.columns[:-1]
    return (
        df.filter(~any_null(*key_columns))
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("row_count"),
            (F.min("content") != F.max("content")).alias("conflicting"),
        )
        .filter(F.col("row_count") > 1)
        .withColumns(
            {"rule_name": F.lit(rule), "value": _columns_to_string(key_columns)}
        )
        .select(DUPLICATE_KEYS.columns)
    )


def _group_rules_by_scan(
    railway: Railway, rules: Iterable[str], *, once_per_list: bool
) -> Iterator[tuple[Table, DataFrame, dict[str, list[str]]]]:
    """Group rules into scans: one for all of a table's row-level rules, and one per array rule.

    Yields the table, its deduplicated rows (exploded for array rules), and each rule's columns.
    """
    row_rules_by_table: dict[Table, dict[str, tuple[str, ...]]] = {}
    for rule in rules:
        table, paths = _resolve_rule(rule)
        root_column = paths[0].partition(".")[0]
        if table.types[root_column].startswith("array"):
            values = F.array_distinct(paths[0]) if once_per_list else paths[0]
            exploded = railway.rows(table.name, root_column).withColumn(
                "entry", F.explode(values)
            )
            yield table, exploded, {rule: ["entry"]}
        else:
            row_rules_by_table.setdefault(table, {})[rule] = paths

    for table, rule_paths in row_rules_by_table.items():
        aliases = {
            path: path.replace(".", "_")
            for paths in rule_paths.values()
            for path in paths
        }
        df = railway.rows(table.name, *(path.partition(".")[0] for path in aliases))
        columns = {
            rule: [aliases[path] for path in paths]
            for rule, paths in rule_paths.items()
        }
        yield table, df.withColumns(
            {name: F.col(path) for path, name in aliases.items()}
        ), columns


def _count_rule_values(
    table: Table,
    df: DataFrame,
    rule_columns: Mapping[str, list[str]],
    fail_conditions: Mapping[str, Column],
) -> DataFrame:
    """Count each rule's non-null values: violations by row key and value, valid values in total.

    Valid rows share their grouping keys, so partial aggregation reduces them to a few rows per task.
    """
    is_checked = {rule: ~any_null(*columns) for rule, columns in rule_columns.items()}
    is_violated = {
        rule: is_checked[rule] & fail_conditions[rule] for rule in rule_columns
    }
    group_keys = [
        F.when(reduce(or_, is_violated.values()), as_json(*table.key)).alias("row_key")
    ]
    rule_structs = []
    for index, (rule, columns) in enumerate(rule_columns.items()):
        checked_column = f"checked_{index}"
        violation_column = f"offender_{index}"
        group_keys.append(is_checked[rule].alias(checked_column))
        group_keys.append(
            F.when(is_violated[rule], _columns_to_string(columns)).alias(
                violation_column
            )
        )
        rule_structs.append(
            F.struct(
                F.when(F.col(checked_column), rule).alias("rule_name"),
                F.when(F.col(violation_column).isNotNull(), F.col("row_key")).alias(
                    "row_key"
                ),
                F.col(violation_column).alias("value"),
            )
        )
    return (
        df.groupBy(group_keys)
        .agg(F.count("*").alias("occurrences"))
        .select(F.inline(F.array(rule_structs)), "occurrences")
        .filter(F.col("rule_name").isNotNull())
    )


def _write_and_summarise_findings(
    store: TableStore,
    findings_table: Table,
    scan_counts: Iterable[DataFrame],
    rules: Iterable[str],
) -> DataFrame:
    """Write the violations and return the number of checked and violating values per rule."""
    counts = materialise(union_all(scan_counts))
    is_violated = F.col("row_key").isNotNull()
    store.commit(replace={findings_table: counts.filter(is_violated)})
    metrics = counts.select(
        "rule_name",
        F.col("occurrences").alias("checked"),
        F.when(is_violated, F.col("occurrences")).alias(findings_table.name),
    )
    return sum_by_label(metrics, "rule_name", rules)
