"""Select and rank rows without sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from railmill.sources.scratch import materialise


def first_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key; nulls sort lowest."""
    return _pick_per_key(df, key_cols, order_by, F.min)


def last_per_key(df: DataFrame, key_cols: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key; nulls sort lowest."""
    return _pick_per_key(df, key_cols, order_by, F.max)


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    # Partial aggregation emits one candidate per key and task. The remaining columns break ties,
    # so the result is deterministic across task retries.
    tiebreak_cols = [
        column for column in df.columns if column not in (*key_cols, *order_by)
    ]
    # Put string keys last: Spark uses a sort aggregate here, and shared id prefixes slow the sort.
    key_cols = sorted(
        key_cols, key=lambda column: df.schema[column].dataType == StringType()
    )
    aggregated = df.groupBy(*key_cols).agg(
        agg_fn(F.struct(*order_by, *tiebreak_cols)).alias("_picked")
    )
    return aggregated.select(*key_cols, "_picked.*").select(df.columns)


def top_n(df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_no``.

    Each task keeps only its local top rows, so the window processes at most ``limit`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*order_by))
    )


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, scaling to groups of any size.

    Rows are range-partitioned by group and sort order, so a large group spans many partitions.
    Each partition is numbered independently, then offset by the group's row count in preceding
    partitions. Range boundaries are sampled, so the partitions are materialised before they
    are counted.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *group_cols)
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .count()
        .select(
            join_key.alias("_part"),
            F.sum("count").over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    )
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    return (
        partitioned.withColumn(output_col, local_row_number)
        .join(F.broadcast(offsets), join_key == F.col("_part"), "left")
        .select(
            *df.columns,
            (F.col(output_col) + F.coalesce("_carried", F.lit(0))).alias(output_col)
        )
    )
