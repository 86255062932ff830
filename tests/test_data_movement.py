"""Tests that bulk jobs avoid broadcasting large tables and shuffling valid rows in full."""

from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from railmill.changes.additions import database_append
from railmill.changes.bulk_booking import booking_ingest
from railmill.database import catalog
from railmill.database.enforcing import validate_rows
from railmill.operators import sieve
from railmill.plans.database import constrained_database_load
from railmill.plans.report_suite import STANDARD_REPORTS, report_suite_run
from railmill.sources.text import read_csv, write_csv
from railmill.specification import load_specification_sql
from tests import builders as make
from tests.support import (
    assert_matches_sql,
    sort_rows,
    settings,
    collect_tuples,
    write_tables,
)

NUM_ROWS = 6000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def rows_moved(spark):
    """Measure total shuffled rows and the row count of the largest broadcast within the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = Counter()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    yield row_counts
    metric_names = {
        "Exchange": "shuffle records written",
        "BroadcastExchange": "number of output rows",
    }
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        metric_values = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metric_values = dict(entry.split(" -> ") for entry in metric_values if entry)
        for node in as_java(status_store.planGraph(execution_id).nodes()):
            if (node_name := node.name()) in metric_names:
                metric = next(
                    m
                    for m in as_java(node.metrics())
                    if m.name() == metric_names[node_name]
                )
                num_rows = int(
                    metric_values.get(str(metric.accumulatorId()), "0").replace(",", "")
                )
                if node_name == "Exchange":
                    row_counts["shuffled"] += num_rows
                else:
                    row_counts["broadcast"] = max(row_counts["broadcast"], num_rows)


def test_append_does_not_broadcast_seats(spark, make_railway, output):
    coaches = [make.coach(f"C{i}", 100) for i in range(20)]
    trains = [
        make.train("T1", coaches=coaches),
        make.train("T2", coaches=coaches, route_id="none"),
    ]
    reference_tables = {"zones": [make.zone()], "divisions": [make.division()]}
    input_dir = make_railway(**make.valid_tables(trains=trains) | reference_tables)
    database_append(spark, input_dir, output_dir=output)
    replayed_tables = {"trains": spark.read.parquet(f"{input_dir}/trains.parquet")}
    with rows_moved(spark) as metrics:
        summary_df = database_append(spark, replayed_tables, output_dir=output).filter(
            "table_name = 'seat'"
        )
    assert collect_tuples(summary_df, "unchanged", "orphaned", "rows_after") == [
        (2000, 2000, 2000)
    ]
    assert spark.read.parquet(f"{output}/seat_quarantine").count() == 2000
    assert 0 < metrics["broadcast"] < len(coaches)


def test_validation_shuffles_one_key_hash_per_valid_row(spark):
    row_id = F.col("id")
    refunds_df = spark.range(NUM_ROWS).select(
        F.greatest(row_id, F.lit(2)).cast("string").alias("refund_id"),
        F.when(row_id.isin(0, 7), "none").otherwise("1").alias("pnr"),
        row_id.cast("string").alias("reason_code"),
        F.when(row_id == 8, -1)
        .otherwise(1)
        .cast("decimal(12,2)")
        .alias("refund_amount"),
        F.lit(make.START.date()).alias("refund_date"),
        row_id.alias("precedence"),
    )
    refunds_df = refunds_df.union(refunds_df.filter("precedence = 9"))
    tickets_df = spark.sql("select '1' pnr")
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        validated_df = validate_rows(
            refunds_df, catalog.TICKET_REFUND, lambda _parent: tickets_df
        )
        actual = collect_tuples(validated_df, "reason_code", "outcome")
    assert len(actual) == NUM_ROWS
    assert sorted(row for row in actual if row[1] != "loaded") == [
        ("0", "unknown_pnr"),
        ("2", "duplicate_key"),
        ("7", "unknown_pnr"),
        ("8", "out_of_range_refund_amount"),
    ]
    assert 0 < metrics["shuffled"] < 1.1 * NUM_ROWS


@pytest.mark.parametrize("blocks", [1, sieve.MAX_BLOCKS])
def test_deduplication_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", blocks)
    rows = [(i % 700, "a") for i in range(1000)] + [(5, "b"), *[(None, None)] * 2]
    deduplicated_df = sieve.drop_duplicate_rows(
        spark.createDataFrame(rows, "key int, value string"), ["key"]
    )
    assert sort_rows(collect_tuples(deduplicated_df)) == sort_rows(set(rows))


def test_gzip_csv_round_trip(spark, tmp_path):
    rows = [("Z1", 'Two\n"lines"', ""), ("Z2", "South", None)]
    csv_dir = tmp_path / "zone.csv"
    write_csv(spark.createDataFrame(rows, catalog.ZONE.ddl), str(csv_dir), "gzip")
    assert {path.suffix for path in csv_dir.glob("part-*")} == {".gz"}
    actual = collect_tuples(read_csv(spark, str(csv_dir), catalog.ZONE))
    assert sorted(actual) == [(*row, None) for row in rows]


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Write many bookings for a single train run.

    The first booking is duplicated, and the last requests the same seat as the first.
    """
    booking_ids = [*range(NUM_ROWS + 1), 0]
    num_coaches = NUM_ROWS // 100
    tables = make.valid_tables(
        trains=[
            make.train(coaches=[make.coach(f"C{i}", 100) for i in range(num_coaches)])
        ],
        tickets=[make.ticket(str(n)) for n in booking_ids],
        payments=[make.payment(f"X{n}") for n in booking_ids],
        passengers=[
            make.passenger(
                str(n),
                coach_code=f"C{n % NUM_ROWS // 100}",
                seat_number=str(n % 100 + 1),
            )
            for n in booking_ids
        ],
    )
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


def test_report_suite_joins_tickets_and_payments_once(spark, busy, output):
    report_names = ["zone_revenue", "train_revenue", "top_spenders", "daily_revenue"]
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        report_suite_run(spark, busy, output_dir=output, names=report_names)
    for name in report_names:
        report_df = spark.read.parquet(f"{output}/{name}")
        assert (
            assert_matches_sql(
                report_df, busy, load_specification_sql(STANDARD_REPORTS[name])
            )
            == 1
        )
    # Six shuffles: key hashes of both feeds, payments once, and tickets three times
    # (for the schedule, payment and user joins).
    assert round(metrics["shuffled"] / NUM_ROWS, 1) == 6


def test_constrained_load_shuffles_only_keys_for_valid_bookings(spark, busy):
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        counts = {
            name: rest
            for name, *rest in collect_tuples(constrained_database_load(spark, busy))
        }
    assert (
        counts["payment"]
        == counts["tickets"]
        == counts["passenger"]
        == [NUM_ROWS + 1, 0]
    )
    # Shuffled per booking: four key hashes, the seat, and five keys to validate tickets,
    # passengers and refunds.
    assert metrics["shuffled"] // NUM_ROWS == 10


def test_booking_ingest_shuffles_only_keys_for_valid_bookings(spark, busy):
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        outcomes = dict(collect_tuples(booking_ingest(spark, busy), "pnr", "outcome"))
    assert outcomes == dict.fromkeys(map(str, range(NUM_ROWS)), "accepted") | {
        str(NUM_ROWS): "seat_taken"
    }
    # Shuffled per booking: five key hashes, five reference table lookups, and both sides of
    # five key-only joins between feeds.
    assert metrics["shuffled"] < 20.5 * NUM_ROWS
