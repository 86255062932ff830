"""Tickets enriched with schedule, payment and user details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.sources.railway import Railway
from railmill.sources.schemas import SCHEDULED_RUN_KEY


def ticket_facts(railway: Railway) -> DataFrame:
    """Left join each ticket to its schedule, payment and user.

    The ``scheduled``, ``paid`` and ``registered`` flags are true on a match and null otherwise.
    """
    lookups = {
        "scheduled": railway.rows("schedules", "ending_ts").toDF(
            *SCHEDULED_RUN_KEY, "ending_ts"
        ),
        "paid": railway.rows("payments"),
        "registered": railway.rows("registered_users", "user_name", "email", "phone"),
    }
    facts = tickets = railway.rows("tickets")
    for flag, lookup in lookups.items():
        join_key = [column for column in lookup.columns if column in tickets.columns]
        facts = facts.join(
            lookup.withColumn(flag, F.lit(True)).hint("merge"), join_key, "left"
        )
    return facts


def paid(facts: DataFrame) -> DataFrame:
    """Filter :func:`ticket_facts` to tickets with a matching payment."""
    return facts.filter("paid")
