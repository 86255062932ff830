"""Read the CSV exports of a SQL database that has the same 25 tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.rules import Relation
from railmill.functions.times import parse_seconds
from railmill.sources.schemas import SchemaMismatchError, Table
from railmill.sources.text import to_csv_line, read_csv_header, read_csv

# Column aliases that an export may use, keyed by catalog column name.
EXPORT_NAMES = {
    "state_name": "state",
    "class_multiplier": "fare_multiplier",
    "user_name": "name",
    "password_hash": "password",
    "work_notes": "description",
    "staff_name": "name",
    "staff_role": "role",
    "payment_method": "method",
    "passenger_name": "name",
    "live_status": "status",
}

# Defaults for columns missing from an export. Other optional columns default to null.
DEFAULTS = {
    "is_junction": False,
    "class_multiplier": 1,
    "inspection_flag": False,
    "train_status": "Active",
    "total_coaches": 0,
    "base_fare": 0,
    "fine_log": 0,
    "halt_time": 0,
    "fare_multiplier": 1,
    "report_id": 0,
}

# Stored as seconds, but exported as a SQL time or interval.
_CLOCK_COLUMNS = ("arrival_time", "departure_time", "halt_time", "running_time")


def read_export(spark: SparkSession, path: str, relation: Relation) -> DataFrame:
    """Read an exported table, matching columns by name and casting them to their declared types.

    The added ``unparsed`` column holds the raw text of malformed rows. Their fields may be
    misaligned, so for tables with secret columns the text is blanked and only the key is kept.
    Raises ``SchemaMismatchError`` for an unknown column or a missing required one with no default.
    """
    header = read_csv_header(spark, path)
    source_names = {
        name: name if name in header else EXPORT_NAMES.get(name)
        for name in relation.columns
    }
    if unknown := [name for name in header if name not in source_names.values()]:
        raise SchemaMismatchError(f"{relation.name} has no column {', '.join(unknown)}")
    fields = relation.fields.items()
    required = (name for name, spec in fields if spec.required and not spec.defaulted)
    if missing := [
        name
        for name in required
        if source_names[name] not in header and name not in DEFAULTS
    ]:
        raise SchemaMismatchError(
            f"the export of {relation.name} lacks {', '.join(missing)}"
        )
    raw_rows = read_csv(
        spark, path, Table(relation.name, dict.fromkeys(header, "string"), ())
    )

    values, is_malformed = {}, F.col("unparsed").isNotNull()
    for name, data_type in relation.types.items():
        if source_names[name] in header:
            values[name] = _parse_column(F.col(source_names[name]), name, data_type)
            is_malformed |= (
                values[name].isNull() & F.col(source_names[name]).isNotNull()
            )
        else:
            values[name] = F.lit(DEFAULTS.get(name)).cast(data_type)
    raw_line = F.coalesce("unparsed", to_csv_line(*header))
    if relation.secrets:
        raw_line = F.lit("")
        redacted_columns = values.keys() - set(relation.key)
        values |= {
            name: F.when(~is_malformed, values[name]) for name in redacted_columns
        }
    columns = (value.alias(name) for name, value in values.items())
    return raw_rows.select(*columns, F.when(is_malformed, raw_line).alias("unparsed"))


def _parse_column(raw_value: Column, name: str, data_type: str) -> Column:
    return (parse_seconds(raw_value) if name in _CLOCK_COLUMNS else raw_value).try_cast(
        data_type
    )
