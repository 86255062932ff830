"""Find groups of accounts linked by shared travellers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.entities.people import TRAVELLER_KEY, get_traveller_bookings
from railmill.operators.components import connected_components
from railmill.operators.joins import join_skewed
from railmill.sources.railway import Source, open_railway


def linked_account_groups(
    spark: SparkSession,
    source: Source,
    *,
    filler_names: Iterable[str] = ("Name To Follow",)
) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared traveller.

    The group id is its minimum user id. Unlinked accounts are excluded, and passengers with a
    placeholder name in ``filler_names`` are ignored. Each account is linked only to the minimum
    user id per traveller, so a traveller's edge count grows linearly rather than quadratically.
    """
    traveller_accounts = (
        get_traveller_bookings(open_railway(spark, source))
        .filter(~F.col("passenger_name").isin(list(filler_names)))
        .select(*TRAVELLER_KEY, "user_id")
        .distinct()
    )
    shared_travellers = (
        traveller_accounts.groupBy(*TRAVELLER_KEY)
        .agg(F.min("user_id").alias("first_user_id"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = join_skewed(traveller_accounts, shared_travellers, TRAVELLER_KEY).select(
        "user_id", "first_user_id"
    )
    members = connected_components(edges).toDF("user_id", "group_id")
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_skewed(members, sizes, ["group_id"]).select(
        "user_id", "group_id", "group_size"
    )
