"""Row-level column expressions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from railmill.sources.schemas import Table


def any_null(*columns: str) -> Column:
    """Return true if any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def fingerprint(table: Table) -> Column:
    """Return a 64-bit row hash, for comparing rows that share a key without shuffling full rows."""
    # Spark's hash skips nulls, so add null flags and serialise nested types to JSON.
    values = (
        F.to_json(name) if "<" in dtype else F.col(name)
        for name, dtype in table.types.items()
    )
    return F.xxhash64(*values, *(F.isnull(name) for name in table.columns))


def as_json(*columns: Column | str) -> Column:
    """Serialise columns to a JSON object, so keys with different schemas can share a table."""
    return F.to_json(
        F.struct(*columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
