"""Helpers to union and aggregate multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def sum_by_label(df: DataFrame, label_col: str, labels: Iterable[str]) -> DataFrame:
    """Group by ``label_col`` and sum all other columns, zero-filling ``labels`` with no rows."""
    metrics = [column for column in df.columns if column != label_col]
    zeros_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(label_col),
        *(F.lit(0).alias(name) for name in metrics)
    )
    sums = (F.sum(name).alias(name) for name in metrics)
    return df.unionByName(zeros_df).groupBy(label_col).agg(*sums)


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str, count_col: str = "row_count"
) -> DataFrame:
    """Return the name and row count of each DataFrame, including empty ones."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), F.lit(1).alias(count_col))
        for name, df in dfs.items()
    )
    return sum_by_label(union_all(labelled_dfs), label_col, dfs)
