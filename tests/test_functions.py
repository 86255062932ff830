import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from railmill.functions.amounts import ratio
from railmill.functions.lists import deduplicate_by_field, adjacent_pairs, sort_by_field
from railmill.functions.rows import fingerprint
from railmill.functions.times import date_before, parse_seconds, seconds_since_first
from railmill.sources.schemas import Table
from tests.support import collect_tuples


def evaluate(spark, schema, rows, expression):
    return [
        value
        for (value,) in collect_tuples(spark.createDataFrame(rows, schema), expression)
    ]


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    amounts = (Decimal(rng.randint(-1000000, 1000000)) / 100 for _ in range(500))
    pairs = [(amount, rng.randint(-40, 40)) for amount in amounts]
    just_below_midpoint = (Decimal("49999999999.99"), 10**13)
    pairs += [
        just_below_midpoint,
        (Decimal("0.01"), 2),
        (Decimal("-0.01"), 2),
        (None, 1),
    ]

    def reference_ratio(numerator, denominator):
        if numerator is None or denominator == 0:
            return None
        cents = Fraction(numerator) * 100 / denominator
        return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))) / 100

    actual = evaluate(
        spark, "a decimal(22,2), b bigint", pairs, ratio(F.col("a"), F.col("b"))
    )
    assert actual == [reference_ratio(*pair) for pair in pairs]


def test_seconds_since_first_handles_midnight_rollovers(spark):
    rows = [([None, 82800, 600, None, 600, 300],), ([],), ([None],)]
    assert evaluate(
        spark, "clock array<int>", rows, seconds_since_first(F.col("clock"))
    ) == [
        [None, 0, 4200, None, 4200, 90300],
        [],
        [None],
    ]


def test_parse_seconds_handles_sql_times_and_intervals(spark):
    expected = {
        "93600": 93600,
        "26:00:00": 93600,
        "1 day 02:00:00": 93600,
        "2 days": 172800,
        "08:05": 29100,
        "08:65:00": None,
        "soon": None,
        "": None,
    }
    rows = [(text,) for text in expected]
    actual = evaluate(spark, "text string", rows, parse_seconds(F.col("text")))
    assert actual == list(expected.values())


def test_date_before_subtracts_months_before_days(spark):
    leap_day = date_before(datetime(2024, 2, 29), years=18)
    short_month = date_before(datetime(2026, 3, 31), months=1, days=5)
    assert collect_tuples(spark.range(1), leap_day, short_month) == [
        (date(2006, 2, 28), date(2026, 2, 23))
    ]


def test_array_functions_skip_nulls_and_preserve_order_of_ties(spark):
    schema = "entries array<struct<rank:int,name:string>>"
    rows = [([(2, "z"), None, (1, "y"), (None, "x"), (2, "a")],), ([],)]
    entries = F.col("entries")
    deduplicated_names = deduplicate_by_field(entries, "rank")["name"]
    assert evaluate(spark, schema, rows, deduplicated_names) == [["z", "y"], []]
    sorted_names = sort_by_field(entries, "rank")["name"]
    assert evaluate(spark, schema, rows, adjacent_pairs(sorted_names)) == [
        [("y", "z"), ("z", "a")],
        [],
    ]


def test_fingerprint_distinguishes_null_positions(spark):
    table = Table(
        "sample", {"a": "string", "b": "string", "c": "array<string>"}, key=()
    )
    rows = [("x", None, None), (None, "x", None), ("x", "", None)]
    rows += [("x", None, entries) for entries in ([], [None], ["y", None], [None, "y"])]
    assert len(set(evaluate(spark, table.ddl, rows * 2, fingerprint(table)))) == len(
        rows
    )
