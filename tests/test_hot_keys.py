"""Check job results and AQE skew join handling when one key accounts for a third of a table."""

import pytest
from pyspark.sql import functions as F

from railmill.jobs import all_jobs
from railmill.sources.railway import open_railway
from railmill.specification import load_specification_sql
from tests import builders as make
from tests.support import (
    SHUFFLE_JOIN_CONF,
    assert_matches_sql,
    executed_plan,
    settings,
    write_tables,
)

NUM_ROWS = 18000


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Replicate the single booking in a valid dataset, with hot keys in several columns."""
    folder = write_tables(tmp_path_factory.mktemp("skewed"), make.valid_tables())
    railway = open_railway(spark, folder)
    row_number = F.col("number")

    def unique_key(prefix):
        return F.concat(F.lit(prefix), row_number)

    def skewed_key(column, prefix, remainder):
        return F.when(row_number % 3 == remainder, F.col(column)).otherwise(
            unique_key(prefix)
        )

    column_overrides = {
        "registered_users": {
            "user_id": unique_key("U"),
            "user_name": skewed_key("user_name", "User ", 0),
        },
        "payments": {"transaction_id": unique_key("X")},
        "tickets": {
            "pnr": unique_key(""),
            "user_id": skewed_key("user_id", "U", 0),
            "transaction_id": skewed_key("transaction_id", "X", 1),
        },
        "passengers": {
            "passenger_id": unique_key("N"),
            "pnr": skewed_key("pnr", "", 2),
        },
    }
    for name, columns in column_overrides.items():
        row_numbers = F.explode(F.sequence(F.lit(2), F.lit(NUM_ROWS)))
        df = (
            railway.delivered(name)
            .withColumn("number", row_numbers)
            .withColumns(columns)
        )
        df.drop("number").repartition(8).write.parquet(
            f"{folder}/{name}.parquet", mode="append"
        )
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "booking_consistency_audit",
        "fare_reconciliation",
        "pnr_details",
        "same_name_users",
        "seat_double_bookings",
        "zone_revenue",
    ],
)
def test_skewed_partition_is_split(spark, skewed, name):
    job = all_jobs()[name]
    with settings(spark, SHUFFLE_JOIN_CONF):
        result = job(spark, skewed)
        assert assert_matches_sql(result, skewed, load_specification_sql(job)) > 0
    assert "skew=true" in executed_plan(result)
