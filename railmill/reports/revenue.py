"""Revenue reports.

Ticket-level reports attribute the full payment amount to each ticket. Payment-level reports
count each payment once, whether or not it has a ticket. Null amounts are ignored, negative
amounts are included, and refunds are deducted only where stated.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.entities.places import join_station
from railmill.entities.sales import paid, ticket_facts
from railmill.entities.stock import coaches, seat_price
from railmill.functions.amounts import (
    TOTAL_TYPE,
    or_zero,
    percent,
    ratio,
    rounded_mean,
    total,
)
from railmill.functions.times import time_or_now
from railmill.operators.ranking import top_n
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.scratch import materialise


def zone_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and booking counts by boarding zone, highest revenue first."""
    return _aggregate_zone_sales(open_railway(spark, source), "total_bookings").orderBy(
        F.desc_nulls_first("total_revenue"), "zone_id", "zone_name"
    )


def zone_price_per_passenger(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per passenger by boarding zone, highest first."""
    avg_price = ratio(F.col("total_revenue"), F.col("total_passengers"))
    return (
        _aggregate_zone_sales(open_railway(spark, source), "total_passengers")
        .withColumn("avg_price_per_passenger", avg_price)
        .orderBy(F.desc_nulls_first("avg_price_per_passenger"), "zone_id", "zone_name")
    )


def train_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid booking, passenger and revenue totals per train, highest revenue first."""
    return (
        _aggregate_train_sales(open_railway(spark, source))
        .select(
            "train_id",
            "train_name",
            "total_bookings",
            "total_passengers",
            "total_revenue",
        )
        .orderBy(F.desc_nulls_first("total_revenue"), "train_id")
    )


def train_fare_per_passenger(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per passenger by train, highest first."""
    avg_fare = ratio(F.col("total_revenue"), F.col("total_passengers"))
    return (
        _aggregate_train_sales(open_railway(spark, source))
        .select("train_id", "train_name", avg_fare.alias("avg_fare_per_passenger"))
        .orderBy(F.desc_nulls_first("avg_fare_per_passenger"), "train_id")
    )


def top_spenders(spark: SparkSession, source: Source, *, limit: int = 10) -> DataFrame:
    """Return the top registered users by ticket spend, breaking ties by lowest user id."""
    railway = open_railway(spark, source)
    spenders = (
        _aggregate_sales(railway, "user_id", passengers=False)
        .filter(F.col("total_revenue").isNotNull())
        .join(railway.rows("registered_users", "user_name"), "user_id")
        .withColumnRenamed("total_revenue", "total_spent")
        .select("user_id", "user_name", "total_spent", "total_bookings")
    )
    return top_n(spenders, limit, F.desc("total_spent"), "user_id")


def daily_revenue(
    spark: SparkSession, source: Source, *, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return transactions, customers, revenue and average amount per payment date, latest first.

    Null payment times default to ``now``.
    """
    railway = open_railway(spark, source)
    payment_date = time_or_now("payment_time", now).cast("date")
    return (
        _aggregate_payments(railway, "payment_time", payment_date)
        .withColumnRenamed("payment_time", "payment_date")
        .withColumnsRenamed(
            {"total_revenue": "daily_revenue", "avg_amount": "avg_ticket_price"}
        )
        .orderBy(F.desc("payment_date"))
    )


def payment_method_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions, customers and revenue share per payment method.

    Payment method names are not normalised before grouping.
    """
    railway = open_railway(spark, source)
    methods = materialise(
        _aggregate_payments(railway, "payment_method", F.col("payment_method"))
    )
    grand_total = methods.agg(total("total_revenue")).scalar()
    return (
        methods.withColumnRenamed("avg_amount", "avg_transaction")
        .withColumn(
            "revenue_share_percent", percent(F.col("total_revenue"), grand_total)
        )
        .orderBy(F.desc_nulls_first("total_revenue"), "payment_method")
    )


def net_revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue net of refunds by boarding station, division, zone and network.

    Tickets are aggregated once per station, and higher levels are derived from those totals.
    """
    railway = open_railway(spark, source)
    refunds = (
        railway.rows("ticket_refunds", "pnr", "refund_amount")
        .groupBy("pnr")
        .agg(F.sum("refund_amount").alias("refunded"))
    )
    station_totals = (
        railway.rows("tickets", "transaction_id", "boarding_station")
        .join(refunds, "pnr", "left")
        .join(railway.rows("payments", "amount"), "transaction_id")
        .groupBy("boarding_station")
        .agg(
            F.count("pnr").alias("bookings"),
            total(or_zero("amount")).alias("gross_revenue"),
            total(or_zero("refunded")).alias("refunded"),
        )
    )
    metric_columns = ["bookings", "gross_revenue", "refunded"]
    area_columns = {
        "station": "station_id",
        "division": "division_id",
        "zone": "zone_id",
    }
    return (
        join_station(station_totals, railway, "boarding_station", **area_columns)
        .withColumn("network", F.lit("ALL"))
        .unpivot(metric_columns, [*area_columns, "network"], "area_level", "area_id")
        .groupBy("area_level", "area_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            total("gross_revenue").alias("gross_revenue"),
            total("refunded").alias("refunded"),
        )
        .withColumn(
            "net_revenue", (F.col("gross_revenue") - F.col("refunded")).cast(TOTAL_TYPE)
        )
    )


def fare_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return tickets whose payment differs from the total list price of their passengers' seats.

    Tickets with a null payment amount or any unpriced passenger are skipped.
    """
    railway = open_railway(spark, source)
    coach_key = ["train_id", "coach_code"]
    prices = coaches(railway.rows("trains")).select(
        *coach_key, seat_price().alias("price")
    )
    all_priced = F.count("price") == F.count("passenger_id")
    list_fares = (
        railway.rows("passengers", *coach_key)
        .join(prices, coach_key, "left")
        .groupBy("pnr")
        .agg(total("price").alias("list_fare"), all_priced.alias("priced"))
        .filter("priced")
    )
    difference = (F.col("amount") - F.col("list_fare")).cast(TOTAL_TYPE)
    return (
        list_fares.join(railway.rows("tickets", "transaction_id"), "pnr")
        .join(railway.rows("payments", "amount"), "transaction_id")
        .select(
            "pnr",
            "list_fare",
            F.col("amount").alias("paid"),
            difference.alias("difference"),
        )
        .filter(F.col("difference") != 0)
    )


def _aggregate_sales(
    railway: Railway, column: str, *, passengers: bool = True
) -> DataFrame:
    """Pre-aggregate paid tickets by ``column`` before it is used as a join key.

    Counting ``pnr`` keeps it from being pruned from the join, where it exposes payment key skew.
    """
    count_columns = ["passenger_count"] if passengers else []
    tickets = railway.rows("tickets", "transaction_id", column, *count_columns)
    sales = tickets.join(railway.rows("payments", "amount"), "transaction_id")
    return (
        railway.shared(sales, ticket_facts, paid)
        .groupBy(column)
        .agg(
            F.count("pnr").alias("total_bookings"),
            *(
                F.sum(count_column).alias("total_passengers")
                for count_column in count_columns
            ),
            total("amount").alias("total_revenue"),
        )
    )


def _aggregate_train_sales(railway: Railway) -> DataFrame:
    sales = _aggregate_sales(railway, "schedule_train_id")
    trains = railway.rows("trains", "train_name")
    return sales.withColumnRenamed("schedule_train_id", "train_id").join(
        trains, "train_id"
    )


def _aggregate_zone_sales(railway: Railway, metric: str) -> DataFrame:
    """Sum revenue and ``metric`` (the booking or passenger count column) by boarding zone."""
    sales = _aggregate_sales(
        railway, "boarding_station", passengers=metric == "total_passengers"
    )
    return (
        join_station(
            sales, railway, "boarding_station", zone_id="zone_id", zone_name="zone_name"
        )
        .groupBy("zone_id", "zone_name")
        .agg(total("total_revenue").alias("total_revenue"), F.sum(metric).alias(metric))
    )


def _aggregate_payments(railway: Railway, column: str, group_by: Column) -> DataFrame:
    """Aggregate payments by a ``group_by`` expression derived from, and aliased as, ``column``.

    Customers are counted separately because multiple tickets may share a payment.
    """
    payments = railway.rows("payments", "amount", column)
    # The join implies this filter; applying it to both branches lets Spark reuse the shuffle.
    payments = payments.filter(F.col("transaction_id").isNotNull())
    payment_totals = payments.groupBy(group_by.alias(column)).agg(
        F.count("*").alias("total_transactions"),
        total("amount").alias("total_revenue"),
        rounded_mean("amount").alias("avg_amount"),
    )
    payers = railway.delivered("tickets").select("transaction_id", "user_id").distinct()
    customer_counts = (
        railway.shared(payers.join(payments, "transaction_id"), ticket_facts, paid)
        .groupBy(group_by.alias(column))
        .agg(F.count_distinct("user_id").alias("unique_customers"))
    )
    return payment_totals.join(customer_counts, column, "left").select(
        column,
        "total_transactions",
        or_zero("unique_customers"),
        "total_revenue",
        "avg_amount",
    )
