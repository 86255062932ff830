"""Passenger demographics and multi-account booking reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.people import TRAVELLER_KEY, get_traveller_bookings
from railmill.functions.labels import first_matching_label
from railmill.functions.times import date_before
from railmill.sources.railway import Source, open_railway

ADULT_AGE = 18

# Age band labels mapped to their exclusive upper bounds. The oldest band has no upper bound.
AGE_BANDS = {"Less than 18": 18, "18 - 35": 35, "35 - 60": 60}
OLDEST_BAND = "60 or more"


def passenger_age_groups(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Count passengers per age band as of ``now``, highest count first.

    A person is counted once per ticket.
    """
    band_conditions = {
        band: _is_younger_than(age, now) for band, age in AGE_BANDS.items()
    }
    return (
        open_railway(spark, source)
        .rows("passengers", "dob")
        .filter(F.col("dob").isNotNull())
        .groupBy(
            first_matching_label(band_conditions, otherwise=OLDEST_BAND).alias(
                "age_group"
            )
        )
        .agg(F.count("*").alias("passenger_count"))
        .orderBy(F.desc("passenger_count"), "age_group")
    )


def minor_passengers(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return passengers under 18 as of ``now``, youngest first."""
    columns = (
        "passenger_name",
        "gender",
        "dob",
        "train_id",
        "coach_code",
        "seat_number",
    )
    return (
        open_railway(spark, source)
        .rows("passengers", *columns, "berth_pref")
        .filter(_is_younger_than(ADULT_AGE, now))
        .orderBy(F.desc("dob"), "pnr", "passenger_id")
    )


def multi_account_passengers(
    spark: SparkSession, source: Source, *, min_accounts: int = 2
) -> DataFrame:
    """Return travellers booked by at least ``min_accounts`` distinct accounts.

    Travellers are matched on exact name and date of birth.
    """
    return (
        get_traveller_bookings(open_railway(spark, source))
        .groupBy(*TRAVELLER_KEY, "user_id")
        .count()
        .groupBy(*TRAVELLER_KEY)
        .agg(
            F.count("*").alias("accounts"),
            F.sum("count").alias("bookings"),
            F.min("user_id").alias("first_user_id"),
        )
        .filter(F.col("accounts") >= min_accounts)
    )


def _is_younger_than(age: int, now: datetime) -> Column:
    return F.col("dob") > date_before(now, years=age)
