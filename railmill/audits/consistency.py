"""Consistency checks not covered by declared constraints. Nulls never count as violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.entities.runs import sorted_stops
from railmill.functions.amounts import or_zero
from railmill.functions.labels import all_matching_labels
from railmill.functions.lists import adjacent_pairs
from railmill.functions.times import clock_gap, seconds_between
from railmill.operators.combining import union_all
from railmill.operators.joins import flag_among
from railmill.sources.railway import Railway, Source, open_railway


def booking_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per inconsistency between a ticket and its passengers, payment or refunds."""
    railway = open_railway(spark, source)
    passenger_stats = (
        railway.rows("passengers", "train_id")
        .groupBy("pnr")
        .agg(
            F.count("*").alias("passengers"),
            F.min("train_id").alias("first_train"),
            F.max("train_id").alias("last_train"),
        )
    )
    refund_totals = (
        railway.rows("ticket_refunds", "pnr", "refund_amount")
        .groupBy("pnr")
        .agg(F.sum("refund_amount").alias("refunded"))
    )
    train_id = F.col("schedule_train_id")
    violated_rules = all_matching_labels(
        {
            "count_mismatch": F.col("passenger_count") != or_zero("passengers"),
            "wrong_train": (F.col("first_train") != train_id)
            | (F.col("last_train") != train_id),
            "booked_before_payment": F.col("booking_ts") < F.col("payment_time"),
            "over_refunded": F.col("refunded") > F.col("amount"),
        }
    )
    ticket_columns = (
        "transaction_id",
        "schedule_train_id",
        "passenger_count",
        "booking_ts",
    )
    # Deduplicating on pnr also partitions the tickets by the join key of both one-to-one joins.
    return (
        railway.delivered("tickets")
        .select("pnr", *ticket_columns)
        .dropDuplicates(["pnr"])
        .join(passenger_stats, "pnr", "left")
        .join(refund_totals, "pnr", "left")
        .join(
            railway.rows("payments", "amount", "payment_time"), "transaction_id", "left"
        )
        .select("pnr", F.explode(violated_rules).alias("rule_name"))
    )


def operations_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List routes, trains and staff with an inconsistent timetable, composition or posting."""
    railway = open_railway(spark, source)
    audits = (
        _find_route_violations,
        _find_run_violations,
        _find_train_violations,
        _find_posting_violations,
    )
    return union_all(audit(railway) for audit in audits)


def _find_route_violations(railway: Railway) -> DataFrame:
    def is_non_increasing(pair: Column) -> Column:
        return pair["later"] <= pair["earlier"]

    def has_halt_mismatch(stop: Column) -> Column:
        return stop["halt_time"] != clock_gap(
            stop["arrival_time"], stop["departure_time"]
        )

    distances = F.col("stops.distance_from_source")
    violations = {
        "distance_not_rising": F.size(
            F.filter(adjacent_pairs(distances), is_non_increasing)
        ),
        "halt_mismatch": F.size(F.filter("stops", has_halt_mismatch)),
        "total_distance_mismatch": F.get(F.reverse(distances), 0)
        != F.col("total_distance"),
    }
    routes = railway.rows("routes").withColumn("stops", sorted_stops())
    return _unpivot_violations(routes, "route_id", violations)


def _find_run_violations(railway: Railway) -> DataFrame:
    has_time_mismatch = F.col("running_time") != seconds_between(
        "starting_ts", "ending_ts"
    )
    train_routes = railway.rows("trains").select(
        "train_id", F.col("route_id").alias("regular_route")
    )
    diverted_runs = F.when(F.col("route_id") != F.col("regular_route"), F.col("runs"))
    train_counts = (
        railway.rows("schedules", "route_id", "running_time", "ending_ts")
        .groupBy("train_id", "route_id")
        .agg(
            F.count("*").alias("runs"), F.count_if(has_time_mismatch).alias("mistimed")
        )
        .join(train_routes, "train_id", "left")
        .groupBy("train_id")
        .agg(
            F.sum("mistimed").alias("mistimed"), F.sum(diverted_runs).alias("diverted")
        )
    )
    violations = {
        "running_time_mismatch": F.col("mistimed"),
        "route_mismatch": F.col("diverted"),
    }
    return _unpivot_violations(train_counts, "train_id", violations)


def _find_train_violations(railway: Railway) -> DataFrame:
    has_mismatch = F.col("total_coaches") != F.size("coaches")
    return _unpivot_violations(
        railway.rows("trains"), "train_id", {"coach_count_mismatch": has_mismatch}
    )


def _find_posting_violations(railway: Railway) -> DataFrame:
    staff = railway.rows("staff", "division_id", "zone_id")
    for flag, join_keys in (
        ("has_division", ["division_id"]),
        ("in_zone", ["division_id", "zone_id"]),
    ):
        staff = flag_among(
            staff,
            flag,
            join_keys,
            railway.rows("stations").select(join_keys).distinct(),
        )
    has_mismatch = F.col("has_division") & ~F.col("in_zone")
    return _unpivot_violations(staff, "staff_id", {"zone_mismatch": has_mismatch})


def _unpivot_violations(
    df: DataFrame, id_column: str, violations: Mapping[str, Column]
) -> DataFrame:
    counts = [count.cast("bigint").alias(rule) for rule, count in violations.items()]
    return (
        df.select(F.col(id_column).alias("entity_id"), *counts)
        .unpivot("entity_id", list(violations), "rule_name", "violations")
        .filter(F.col("violations") > 0)
        .select("rule_name", "entity_id", "violations")
    )
