"""Travellers, identified by name and date of birth because they have no id across tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.sources.railway import Railway

TRAVELLER_KEY = ("passenger_name", "dob")


def get_traveller_bookings(railway: Railway) -> DataFrame:
    """Return one row per identifiable traveller and ticket, with the user who booked it."""
    travellers = (
        railway.delivered("passengers")
        .filter(F.col("dob").isNotNull())
        .select("pnr", *TRAVELLER_KEY)
        .distinct()
    )
    tickets = railway.rows("tickets", "user_id").filter(F.col("user_id").isNotNull())
    return travellers.join(tickets, "pnr")
