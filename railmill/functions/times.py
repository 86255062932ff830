"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def time_or_now(column: str, now: datetime) -> Column:
    """Fill nulls in a timestamp column with ``now``, keeping the column name."""
    return F.coalesce(column, timestamp(now)).alias(column)


def date_or_today(column: str, now: datetime) -> Column:
    """Fill nulls in a date column with the date of ``now``, keeping the column name."""
    return F.coalesce(column, F.lit(now.date())).alias(column)


def date_before(
    now: datetime, *, years: int = 0, months: int = 0, days: int = 0
) -> Column:
    """Subtract years and months (clamping to month end), then days, from the date of ``now``."""
    return F.date_sub(F.add_months(F.lit(now.date()), -(12 * years + months)), days)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from column ``start`` to column ``end``, with microsecond precision."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return ts + F.expr("INTERVAL 1 SECOND") * seconds


def microseconds_since(start: datetime, ts: Column) -> Column:
    """Return the microseconds from ``start`` to ``ts``. Inverse of :func:`plus_microseconds`."""
    return ((ts - timestamp(start)).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def plus_microseconds(start: datetime, microseconds: Column) -> Column:
    return timestamp(start) + F.expr("INTERVAL 1 MICROSECOND") * microseconds


def start_of_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return plus_seconds(midnight, F.hour(ts) * SECONDS_PER_HOUR)


def parse_seconds(text: Column) -> Column:
    """Read '93600', '26:00:00' or '1 day 02:00:00' as seconds; anything else is null."""
    pattern = r"^(?=.)(?:(\d{1,6}) days? ?)?(?:(\d{1,6}):([0-5]\d)(?::([0-5]\d))?)?$"
    units = enumerate((SECONDS_PER_DAY, SECONDS_PER_HOUR, 60, 1), start=1)
    parts = (
        F.regexp_extract(text, pattern, idx).try_cast("bigint") * unit
        for idx, unit in units
    )
    seconds = sum(F.coalesce(part, F.lit(0)) for part in parts)
    return F.coalesce(text.try_cast("bigint"), F.when(text.rlike(pattern), seconds))


def clock_gap(earlier: Column, later: Column) -> Column:
    """Return the seconds between two times of day, crossing midnight if ``later < earlier``."""
    gap = later.cast("bigint") - earlier
    return F.when(gap < 0, gap + SECONDS_PER_DAY).otherwise(gap)


def seconds_since_first(clock_times: Column) -> Column:
    """Convert an array of times of day to seconds since the first, handling midnight rollover.

    Null elements stay null and are ignored when detecting a rollover.
    """

    def make_state(clock_time: Column, elapsed: Column, results: Column) -> Column:
        return F.struct(
            clock_time.cast("bigint").alias("reading"),
            elapsed.cast("bigint").alias("elapsed"),
            results.cast("array<bigint>").alias("results"),
        )

    def update_state(acc: Column, clock_time: Column) -> Column:
        elapsed = acc["elapsed"] + F.coalesce(
            clock_gap(acc["reading"], clock_time), F.lit(0)
        )
        results = F.concat(
            acc["results"], F.array(F.when(clock_time.isNotNull(), elapsed))
        )
        return make_state(F.coalesce(clock_time, acc["reading"]), elapsed, results)

    initial_state = make_state(F.lit(None), F.lit(0), F.array())
    return F.aggregate(
        clock_times, initial_state, update_state, lambda acc: acc["results"]
    )
