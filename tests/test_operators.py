import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from railmill.operators.combining import count_rows
from railmill.operators.concurrency import run_concurrently
from railmill.operators.joins import flag_among, flag_outranked
from railmill.operators.narrowing import narrow
from railmill.operators.ranking import add_row_numbers
from tests.support import (
    SHUFFLE_JOIN_CONF,
    executed_plan,
    sort_rows,
    settings,
    collect_tuples,
)


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark):
    rng = random.Random(2)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    rows = [(rng.choice(groups), rng.randint(0, 3), row_id) for row_id in range(3000)]
    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))

    df = spark.createDataFrame(rows, "team string, score int, id int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_numbers(df, "place", ["team"], [F.desc("score"), "id"])
        actual = collect_tuples(numbered, "*", F.spark_partition_id())
    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    assert len({row[-1] for row in actual if row[0] == "hot"}) > 1


def test_skew_join_splits_hot_key_when_other_side_is_grouped_by_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60000, numPartitions=16).select(
        key, F.md5(F.col("id").cast("string"))
    )
    lookup_keys = spark.range(2000).select(F.col("id") % 1000).distinct()
    with settings(spark, SHUFFLE_JOIN_CONF):
        flagged = flag_among(df, "known", ["key"], lookup_keys)
        flagged = flagged.withColumn("task", F.spark_partition_id())
        actual = flagged.collect()
    assert "skew=true" in executed_plan(flagged)
    assert len(actual) == 60000
    assert all(row.known == (row.key < 1000) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 6000


def test_flag_outranked_flags_only_ranks_above_minimum_per_non_null_key(spark):
    rows = [("a", 2), ("a", 1), ("a", 1), ("b", 3), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "value string, rank int")
    flagged = flag_outranked(df, "late", ["value"], "rank", df)
    assert flagged.count() == len(rows)
    assert collect_tuples(flagged.filter("late"), "value", "rank") == [("a", 2)]


def test_filter_by_composite_key_matches_whole_tuples(spark):
    early = datetime(2026, 3, 8, 2, 30)
    late = datetime(2026, 3, 9)
    schema = "train string, start timestamp_ntz"
    df = spark.createDataFrame(
        [(t, s) for t in ("A", "B", None) for s in (early, late)], schema
    )
    filter_keys = [("A", early), ("B", late), ("B", late), (None, late)]
    for keys in (
        filter_keys,
        spark.createDataFrame(filter_keys, schema).toDF("x", "y"),
    ):
        assert (
            sort_rows(collect_tuples(narrow(df, keys, "train", "start")))
            == filter_keys[:2]
        )
    assert narrow(df, [], "train", "start").isEmpty()
    assert narrow(df, "A", "train").count() == 2


def test_count_rows_includes_empty_dataframes(spark):
    counts = count_rows({"some": spark.range(3), "none": spark.range(0)}, "name")
    assert dict(collect_tuples(counts)) == {"some": 3, "none": 0}


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(1 / divisor), range(20))
    assert len(results) == 19
