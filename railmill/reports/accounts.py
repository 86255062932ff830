"""Reports on user accounts and unusual booking activity."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.functions.amounts import or_zero, percent
from railmill.functions.times import start_of_hour, time_or_now
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources.railway import Source, open_railway

# Account columns that reports may expose: everything except the password hash.
PROFILE_COLUMNS = ("user_id", "user_name", "email", "dob", "address", "phone")


def user_profile_lookup(
    spark: SparkSession, source: Source, *, requests: DataFrame | Iterable[tuple]
) -> DataFrame:
    """Return the user profiles that match a batch of requests by id or by email.

    ``requests`` is a DataFrame or list of ``request_id``, ``user_id`` and ``email``; nulls never
    match. Ids and emails are exploded into one join key, so a single equi-join replaces the
    nested loop join that an OR condition would require.
    """
    if not isinstance(requests, DataFrame):
        schema = "request_id string, user_id string, email string"
        requests = spark.createDataFrame(requests, schema)
    profiles = open_railway(spark, source).rows("registered_users", *PROFILE_COLUMNS)
    lookup_keys = F.posexplode(F.array("user_id", "email")).alias(
        "handle_kind", "handle"
    )
    return (
        requests.select("request_id", lookup_keys)
        .join(profiles.select("*", lookup_keys), ["handle", "handle_kind"])
        .select("request_id", *PROFILE_COLUMNS)
        .distinct()
    )


def same_name_users(
    spark: SparkSession,
    source: Source,
    *,
    names: FilterValues = None,
    min_accounts: int = 2
) -> DataFrame:
    """Return accounts whose exact name is shared by at least ``min_accounts`` accounts.

    With ``names`` and ``min_accounts=1`` this is a plain search by name.
    """
    railway = open_railway(spark, source)
    profiles = narrow(
        railway.rows("registered_users", *PROFILE_COLUMNS), names, "user_name"
    )
    name_counts = (
        profiles.groupBy("user_name")
        .agg(F.count("*").alias("accounts_with_name"))
        .filter(F.col("accounts_with_name") >= min_accounts)
    )
    return join_skewed(profiles, name_counts, ["user_name"]).select(
        *PROFILE_COLUMNS, "accounts_with_name"
    )


def power_users(
    spark: SparkSession, source: Source, *, min_bookings: int = 3
) -> DataFrame:
    """Return registered users with at least ``min_bookings`` tickets, most tickets first."""
    railway = open_railway(spark, source)
    frequent_users = (
        railway.rows("tickets", "user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("total_bookings"))
        .filter(F.col("total_bookings") >= min_bookings)
    )
    return (
        railway.rows("registered_users", "user_name")
        .join(frequent_users, "user_id")
        .orderBy(F.desc("total_bookings"), "user_id")
    )


def high_cancellation_users(
    spark: SparkSession, source: Source, *, min_rate: float = 50
) -> DataFrame:
    """Return registered users whose refund count is at least ``min_rate`` percent of bookings.

    A ticket refunded twice counts twice, so the rate can exceed 100.
    """
    railway = open_railway(spark, source)
    refund_counts = railway.rows("ticket_refunds", "pnr").groupBy("pnr").count()
    rate = percent(F.col("cancelled_bookings"), F.col("total_bookings"))
    flagged_users = (
        railway.rows("tickets", "user_id")
        .join(refund_counts, "pnr", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("total_bookings"),
            F.sum(or_zero("count")).alias("cancelled_bookings"),
        )
        .withColumn("cancellation_rate", rate)
        .filter(F.col("cancellation_rate") >= min_rate)
    )
    return (
        railway.rows("registered_users", "user_name", "email")
        .join(flagged_users, "user_id")
        .orderBy(F.desc("cancellation_rate"), "user_id")
    )


def booking_bursts(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    min_bookings: int = 1
) -> DataFrame:
    """Count bookings per user and hourly bucket, highest counts first.

    Raise ``min_bookings`` to see only the spikes. Null booking times default to ``now``.
    """
    return (
        open_railway(spark, source)
        .rows("tickets", "user_id", "booking_ts")
        .filter(F.col("user_id").isNotNull())
        .groupBy(
            "user_id", start_of_hour(time_or_now("booking_ts", now)).alias("hour_slot")
        )
        .agg(F.count("*").alias("bookings_in_hour"))
        .filter(F.col("bookings_in_hour") >= min_bookings)
        .orderBy(F.desc("bookings_in_hour"), "hour_slot", "user_id")
    )
