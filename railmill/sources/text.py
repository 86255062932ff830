"""Lossless CSV readers and writers.

The dialect follows RFC 4180: a header row, quotes escaped by doubling, and no special meaning
for backslashes. An empty field is null, and ``""`` is an empty string. The line ending (CRLF or
LF) is detected from the first header. Values may contain line breaks, so files are not splittable
across tasks; large inputs should be supplied as many files.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.sources.schemas import Table

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write flat rows to a new folder of CSV files, optionally with a codec such as 'gzip'."""
    writer = rows.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, lineSep="\n", compression=compression)


def to_csv_line(*columns: str) -> Column:
    """Serialise the columns as a single CSV record."""
    return F.to_csv(F.struct(*columns), {**_CSV_OPTIONS, "header": False})


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the first field of each record written by :func:`write_csv`."""
    reader = spark.read.schema("first string").options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True
    )
    return reader.csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the CSV header."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files with a declared schema, failing if a header does not match it.

    The added ``unparsed`` column holds the raw text of malformed records (wrong field count or a
    value that cannot be parsed as its column's type), and is null for valid records.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header[0].endswith("\r") else "\n"
    # Spark also converts quoted strings equal to nullValue to null, so the sentinel for an
    # empty field must not collide with any real value.
    reader = spark.read.schema(f"{table.ddl}, unparsed string").options(
        **_CSV_OPTIONS,
        lineSep=line_sep,
        multiLine=True,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
        columnNameOfCorruptRecord="unparsed",
    )
    return reader.csv(path)
