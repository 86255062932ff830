"""Helpers for writing test input data and comparing Spark results with reference SQL."""

import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from railmill.sources.schemas import SOURCE_TABLES

# Simulate large tables on small data: disable auto-broadcast and lower the skew threshold.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def arrow_schema(table_name):
    """Convert a raw table's declared schema to an Arrow schema via DuckDB types."""
    casts = []
    for column, dtype in SOURCE_TABLES[table_name].types.items():
        dtype = re.sub(r"array<(.*)>", r"\1[]", dtype).replace(
            "timestamp_ntz", "timestamp"
        )
        casts.append(
            f"null::{dtype.translate(str.maketrans('<>:', '() '))} as {column}"
        )
    return pa.table(duckdb.sql(f"select {', '.join(casts)}")).schema


def append_raw_file(data_dir, table_name, rows):
    """Append rows to a raw table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"delivery-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table_name)), path)


def write_tables(data_dir, tables):
    for name in SOURCE_TABLES:
        append_raw_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def connect(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"create view {path.stem} as select * from read_parquet('{files}')"
        )
    return connection


def query(data_dir, sql):
    return connect(data_dir).execute(sql).fetchall()


def collect_tuples(df, *columns):
    """Collect a DataFrame as plain tuples, optionally selecting only the given columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, str(value)) for value in row]
    )


def select(data_dir, table_name, columns="*"):
    """Read a stored table with DuckDB and return its rows sorted."""
    source = f"read_parquet('{data_dir}/{table_name}/**/*.parquet')"
    return sort_rows(
        duckdb.connect().execute(f"select {columns} from {source}").fetchall()
    )


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that a DataFrame has the same columns, types and rows as the SQL result.

    Row order is compared only if the last line of the query starts with "order by".
    """
    connection = connect(data_dir)
    spark_types = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
    sql_schema = connection.execute(f"describe {sql}").fetchall()
    assert result_df.dtypes == [
        (name, spark_types.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]

    actual = collect_tuples(result_df)
    expected = connection.execute(sql).fetchall()
    if not sql.strip().splitlines()[-1].startswith("order by"):
        actual = sort_rows(actual)
        expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )
    return len(actual)


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df):
    """Return the physical plan as text. Collect the DataFrame first to get the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
