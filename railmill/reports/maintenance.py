"""Train and locomotive maintenance reports. Null maintenance dates default to today."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.runs import rename_run_columns
from railmill.functions.amounts import or_zero
from railmill.functions.labels import first_matching_label
from railmill.functions.times import date_before, date_or_today, timestamp
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY

# The default service interval is one month and five days.
SERVICE_MONTHS = 1
SERVICE_DAYS = 5


def train_maintenance_age(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    months: int = SERVICE_MONTHS,
    days: int = SERVICE_DAYS,
) -> DataFrame:
    """Classify each train's last maintenance as missing, within the given period, or older."""
    railway = open_railway(spark, source)
    last_service = F.col("last_service_date")
    period = f"{months} Month {days} Days"
    status = first_matching_label(
        {
            "NO_RECORD": last_service.isNull(),
            f"IN_LAST_{period}": last_service
            >= date_before(now, months=months, days=days),
        },
        otherwise=f"OLDER_THAN_{period}",
    )
    return (
        railway.rows("trains", "train_name")
        .join(_get_last_service_dates(railway, now), "train_id", "left")
        .withColumn("maintenance_status", status)
        .withColumnRenamed("last_service_date", "last_maintenance")
        .orderBy("train_id")
    )


def locomotive_service_age(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return each locomotive's shed and days since last service, least recently serviced first."""
    return (
        _get_locomotive_services(
            open_railway(spark, source), now, "loco_class", "shed.shed_name"
        )
        .select("loco_id", "loco_class", "shed_name", "last_service_date")
        .withColumn(
            "days_since_service", F.datediff(F.lit(now.date()), "last_service_date")
        )
        .orderBy(F.desc_nulls_last("days_since_service"), "loco_id")
    )


def overdue_locomotives(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    months: int = SERVICE_MONTHS,
    days: int = SERVICE_DAYS,
) -> DataFrame:
    """Return locomotives that were never serviced or not serviced within the given period."""
    last_service = F.col("last_service_date")
    cutoff = date_before(now, months=months, days=days)
    return (
        _get_locomotive_services(open_railway(spark, source), now, "shed.shed_id")
        .select("loco_id", "train_id", "shed_id", "last_service_date")
        .filter(last_service.isNull() | (last_service < cutoff))
        .withColumn("days_overdue", F.datediff(cutoff, last_service))
        .withColumn(
            "reason",
            F.when(last_service.isNull(), "never_serviced").otherwise("overdue"),
        )
    )


def maintenance_crews(
    spark: SparkSession,
    source: Source,
    *,
    now: datetime = DEFAULT_NOW,
    records: FilterValues = None,
) -> DataFrame:
    """Return the staff on each maintenance job with their roles, excluding unmatched staff ids."""
    railway = open_railway(spark, source)
    jobs = railway.rows(
        "maintenance_records", "train_id", "maintenance_date", "staff_ids"
    )
    return (
        narrow(jobs, records, "maintenance_id")
        .withColumn("staff_id", F.explode(F.array_distinct("staff_ids")))
        .join(railway.rows("staff", "staff_role"), "staff_id")
        .select(
            "maintenance_id",
            "staff_id",
            "train_id",
            date_or_today("maintenance_date", now),
            "staff_role",
        )
    )


def runs_under_open_maintenance(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return future runs with open maintenance as of departure, and their booking totals.

    To avoid a many-to-many join between runs and records, open records are pre-aggregated by
    train and effective date, with past dates clamped to today. Each run then sums the counts
    effective on or before its start date.
    """
    railway = open_railway(spark, source)
    opened_date = date_or_today("maintenance_date", now)
    blocks = (
        railway.rows(
            "maintenance_records", "train_id", "maintenance_date", "maintenance_status"
        )
        .filter(F.col("maintenance_status") == "In Progress")
        .groupBy(
            "train_id", F.greatest(opened_date, F.lit(now.date())).alias("blocks_from")
        )
        .agg(F.count("*").alias("records"), F.min(opened_date).alias("opened"))
        .groupBy("train_id")
        .agg(
            F.collect_list(F.struct("blocks_from", "records", "opened")).alias("blocks")
        )
    )
    start = F.col("starting_ts")
    active_blocks = F.filter(
        "blocks", lambda block: block["blocks_from"] <= start.cast("date")
    )
    record_count = F.aggregate(
        "blocks.records", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    blocked_runs = (
        join_skewed(
            railway.keys("schedules").filter(start > timestamp(now)),
            blocks,
            ["train_id"],
        )
        .withColumn("blocks", active_blocks)
        .filter(F.size("blocks") > 0)
        .withColumns(
            {"open_records": record_count, "open_since": F.array_min("blocks.opened")}
        )
        .drop("blocks")
    )
    bookings = (
        rename_run_columns(
            railway.rows("tickets", *SCHEDULED_RUN_KEY, "passenger_count")
        )
        .filter(start > timestamp(now))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.sum("passenger_count").alias("booked_passengers"),
        )
    )
    return blocked_runs.join(bookings, list(RUN_KEY), "left").select(
        *blocked_runs.columns, or_zero("bookings"), or_zero("booked_passengers")
    )


def _get_last_service_dates(railway: Railway, now: datetime) -> DataFrame:
    """Return the latest maintenance date per train, regardless of type or status."""
    return (
        railway.delivered("maintenance_records")
        .groupBy("train_id")
        .agg(F.max(date_or_today("maintenance_date", now)).alias("last_service_date"))
    )


def _get_locomotive_services(
    railway: Railway, now: datetime, *train_columns: str
) -> DataFrame:
    """Return each locomotive's latest service date across all of its trains.

    ``train_columns`` are taken from the train with the lowest id.
    """
    return (
        railway.padded("trains")
        .dropna(subset="loco_id")
        .join(_get_last_service_dates(railway, now), "train_id", "left")
        .groupBy("loco_id")
        .agg(
            F.min(F.struct("train_id", *train_columns)).alias("train"),
            F.max("last_service_date").alias("last_service_date"),
        )
        .select("loco_id", "train.*", "last_service_date")
    )
