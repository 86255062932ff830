"""Train coaches and their seats."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railmill.functions.amounts import TOTAL_TYPE
from railmill.functions.lists import deduplicate_by_field
from railmill.operators.concurrency import repartition_by_key

MAX_SEATS_PER_COACH = 100

# Berth types in one bay or row, by coach type. The pattern repeats along the coach from seat 1.
THREE_TIER_LAYOUT = [
    "Lower",
    "Middle",
    "Upper",
    "Lower",
    "Middle",
    "Upper",
    "Side Lower",
    "Side Upper",
]
BERTH_LAYOUTS = {
    "Sleeper": THREE_TIER_LAYOUT,
    "AC Third": THREE_TIER_LAYOUT,
    "AC Second": ["Lower", "Upper", "Lower", "Upper", "Side Lower", "Side Upper"],
    "Exec Class": ["Window", "Aisle", "Aisle", "Window"],
    "Chair Car": ["Window", "Middle", "Aisle", "Aisle", "Window"],
}
DEFAULT_BERTH_LAYOUT = ["Window", "Middle", "Aisle", "Aisle", "Middle", "Window"]


def coaches(trains: DataFrame) -> DataFrame:
    """Explode trains into one row per coach, keeping each train's first entry per coach code."""
    unique_coaches = deduplicate_by_field(F.col("coaches"), "coach_code")
    return trains.select("*", F.inline(unique_coaches)).drop("coaches")


def seat_count() -> Column:
    """Return the seat count of a :func:`coaches` row, clamped to ``[0, MAX_SEATS_PER_COACH]``."""
    return F.least(F.greatest("total_seats", F.lit(0)), F.lit(MAX_SEATS_PER_COACH))


def seat_price() -> Column:
    """Return the list price per seat for a :func:`coaches` row."""
    price = F.col("base_fare") * F.col("class_multiplier") * F.col("fare_multiplier")
    return F.round(price, 2).cast(TOTAL_TYPE)


def seats(coach_rows: DataFrame) -> DataFrame:
    """Explode coaches into one row per numbered seat, with its berth type.

    Each coach expands to up to 100 rows, so the coaches are first repartitioned across all tasks.
    """
    layouts = (
        F.when(F.col("coach_type") == coach_type, F.lit(layout))
        for coach_type, layout in BERTH_LAYOUTS.items()
    )
    seat_rows = (
        repartition_by_key(
            coach_rows.filter(F.col("total_seats") > 0), "train_id", "coach_code"
        )
        .withColumn("layout", F.coalesce(*layouts, F.lit(DEFAULT_BERTH_LAYOUT)))
        .withColumn("number", F.explode(F.sequence(F.lit(1), seat_count())))
    )
    return seat_rows.select(
        "train_id",
        "coach_code",
        F.col("number").cast("string").alias("seat_number"),
        F.get("layout", (F.col("number") - 1) % F.size("layout")).alias("berth_type"),
    )
