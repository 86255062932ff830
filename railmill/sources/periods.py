"""Event-time ranges for partition pruning and predicate pushdown on stored tables."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Period(NamedTuple):
    """An inclusive time range for one day. Fields are strings to support Spark's full year range."""

    day: str
    first: str
    last: str

    def whole_day(self) -> "Period":
        return Period(self.day, self.day, f"{self.day} 23:59:59.999999")


Periods = Sequence[Period] | None


def get_covering_periods(
    df: DataFrame, event_time: str, margin: timedelta = timedelta(0)
) -> list[Period]:
    """Return one period per day, together covering every event time plus or minus ``margin``."""
    start = F.col(event_time) - F.lit(margin)
    end = F.col(event_time) + F.lit(margin)
    days = F.sequence(F.unix_date(start.cast("date")), F.unix_date(end.cast("date")))
    periods = (
        df.withColumn("_day", F.explode(days))
        .groupBy("_day")
        .agg(F.min(start).alias("first"), F.max(end).alias("last"))
        .withColumn("day", F.date_from_unix_date("_day"))
        .select(*(F.col(field).cast("string") for field in Period._fields))
    )
    return [Period(*row) for row in periods.collect()]


def in_periods(event_time: str, periods: Sequence[Period]) -> Column:
    """Build a predicate on the periods that can be pushed down to Parquet statistics."""
    ranges = (
        f"{event_time} BETWEEN TIMESTAMP_NTZ '{period.first}' AND TIMESTAMP_NTZ '{period.last}'"
        for period in periods
    )
    return F.expr(" OR ".join(ranges))
