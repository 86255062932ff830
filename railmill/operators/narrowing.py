"""Filter a job's data to a caller-supplied set of keys."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from railmill.operators.joins import join_skewed

FilterValues = DataFrame | Iterable | None


def narrow(rows: DataFrame, wanted: FilterValues, *columns: str) -> DataFrame:
    """Filter to rows whose ``columns`` match a key in ``wanted``; ``None`` disables filtering.

    Pass a small key set as a list of values, or of tuples for composite keys, to get predicate
    pushdown. Key sets of any size can be passed as a DataFrame with the columns in the same
    order. Nulls never match.
    """
    if wanted is None:
        return rows
    fields = [rows.schema[column] for column in columns]
    if isinstance(wanted, DataFrame):
        keys_df = wanted.toDF(*columns).select(
            *(F.col(f.name).cast(f.dataType) for f in fields)
        )
        return join_skewed(rows, keys_df.distinct(), columns, "left_semi")

    keys = [wanted] if isinstance(wanted, str) else list(wanted)
    if len(columns) == 1:
        keys = [(key,) for key in keys]
    literals = [
        [_typed_literal(*pair) for pair in zip(key, fields, strict=True)]
        for key in keys
    ]

    # Struct predicates are not pushed down to Parquet, so filter each column separately first.
    for index, column in enumerate(columns):
        rows = rows.filter(F.col(column).isin([key[index] for key in literals]))
    if len(columns) > 1:
        rows = rows.filter(
            F.struct(*columns).isin([F.struct(*key) for key in literals])
        )
    return rows


def _typed_literal(value: object, field: StructField) -> Column:
    # Pass timestamps as ISO strings to avoid conversion through the system time zone.
    literal_value = value.isoformat() if isinstance(value, datetime) else value
    return F.lit(literal_value).cast(field.dataType).alias(field.name)
