"""Joins that handle key skew on the left side.

None of them forces a broadcast. Spark broadcasts a side if it is small enough, and otherwise
shuffles both sides and splits skewed partitions. Skew detection uses compressed size, so
duplicate rows can mask a hot key: callers should either deduplicate before the join or retain a
column that distinguishes the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for AQE skew join optimisation.

    AQE splits a skewed partition only if the join reads both sides directly from its own shuffles
    and no downstream operator relies on their partitioning. An adjacent aggregation or join on the
    same key reuses the shuffle, leaving the hot key in one task. Also joining on a hash of the key,
    seeded with the column names of ``other``, prevents that reuse without changing the result.
    """
    if any(rows.schema[name].dataType != other.schema[name].dataType for name in on):
        raise TypeError(
            f"{', '.join(on)} must have the same types on both sides to hash alike"
        )
    aliases = {name: f"_other_{name}" for name in on}
    seed = F.hash(F.lit(other.columns))
    conditions = [F.hash(*on, seed) == F.hash(*aliases.values(), seed)]
    conditions += [F.col(name) == F.col(alias) for name, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def flag_among(
    rows: DataFrame, flag: str, on: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Add a boolean column marking rows whose join key is in ``keys``, which must be distinct."""
    lookup_df = keys.toDF(*on).withColumn(flag, F.lit(True))
    return join_skewed(rows, lookup_df, on, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def flag_outranked(
    rows: DataFrame, flag: str, on: Sequence[str], rank_col: str, candidates: DataFrame
) -> DataFrame:
    """Add a boolean column marking rows where a candidate has the same key and a smaller rank.

    ``candidates`` must include the rows being ranked. A window would shuffle all rows for a key
    into one task, so this uses map-side aggregation and joins back only the minimum rank of each
    duplicated key. Rows with a null key are never flagged.
    """
    min_ranks = (
        candidates.groupBy(*on)
        .agg(F.min(rank_col).alias("_winner"), F.count("*").alias("_claims"))
        .filter(F.col("_claims") > 1)
        .drop("_claims")
    )
    is_outranked = F.coalesce(F.col("_winner") < F.col(rank_col), F.lit(False))
    return (
        join_skewed(rows, min_ranks, on, "left")
        .withColumn(flag, is_outranked)
        .drop("_winner")
    )
