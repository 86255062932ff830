"""Estimate the refund probability of each booking."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.clock import DEFAULT_NOW
from railmill.functions.amounts import or_zero
from railmill.functions.times import SECONDS_PER_DAY, seconds_between, timestamp
from railmill.models import DEFAULT_TRAIN_BEFORE, linear
from railmill.operators.joins import flag_among, join_skewed
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import Table
from railmill.sources.scratch import materialise, workspace
from railmill.sources.store import Folder, TableStore

PARAMETERS = linear.define_parameter_table("cancellation_risk_parameters")
USER_HISTORIES = Table(
    "user_refund_histories",
    {"user_id": "string", "past_bookings": "bigint", "past_refunds": "bigint"},
    key=("user_id",),
)

# Pseudo-count of bookings used to shrink each user's refund rate towards the global base rate.
PRIOR_BOOKINGS = 15


def cancellation_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    now: datetime = DEFAULT_NOW,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    retrain: bool = True,
) -> DataFrame:
    """Predict each ticket's refund probability for runs starting at or after ``train_before``.

    Uses logistic regression on booking lead time, party size and the user's refund rate in the
    training data. The ``refunded`` label of scored tickets is returned for evaluation only, and
    is final where ``departed`` is true.
    """
    railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    with workspace(spark) as persist_result:
        examples = materialise(_build_examples(railway))
        start_ts = F.col("schedule_starting_ts")
        if retrain:
            _train(examples.filter(start_ts < timestamp(train_before)), store)
        parameters = linear.read_parameters(store, PARAMETERS)
        log_odds = linear.weighted_sum(
            parameters, _build_features(parameters["base_rate"])
        )
        return persist_result(
            examples.filter(start_ts >= timestamp(train_before))
            .join(store.read(USER_HISTORIES), "user_id", "left")
            .select(
                "pnr",
                "refunded",
                (start_ts < timestamp(now)).alias("departed"),
                (1 / (1 + F.exp(-log_odds))).alias("risk"),
            )
        )


def _build_examples(railway: Railway) -> DataFrame:
    tickets = railway.rows(
        "tickets", "user_id", "schedule_starting_ts", "booking_ts", "passenger_count"
    )
    refunded_pnrs = railway.delivered("ticket_refunds").select("pnr").distinct()
    return flag_among(tickets, "refunded", ["pnr"], refunded_pnrs)


def _build_features(base_rate: float) -> dict[str, Column]:
    lead_days = seconds_between("booking_ts", "schedule_starting_ts") / float(
        SECONDS_PER_DAY
    )
    user_refund_rate = (or_zero("past_refunds") + PRIOR_BOOKINGS * base_rate) / (
        or_zero("past_bookings") + PRIOR_BOOKINGS
    )
    return {
        "booked_early": F.log1p(F.greatest(lead_days, F.lit(0.0))),
        "booking_time_unknown": F.col("booking_ts").isNull().cast("double"),
        "party_size": F.log(F.greatest("passenger_count", F.lit(1))),
        "user_habit": F.log(user_refund_rate / base_rate),
    }


def _train(examples: DataFrame, store: TableStore) -> None:
    counts = (
        F.count("*").alias("past_bookings"),
        F.count_if("refunded").alias("past_refunds"),
    )
    booking_count, refund_count = examples.agg(*counts).first()
    base_rate = (refund_count + 1) / (booking_count + 2)
    histories = (
        examples.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts)
    )
    # Exclude each ticket from its own user's history to prevent target leakage.
    leave_one_out_counts = {
        "past_bookings": F.col("past_bookings") - 1,
        "past_refunds": F.col("past_refunds") - F.col("refunded").cast("int"),
    }
    parameters = linear.fit(
        LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4),
        join_skewed(examples, histories, ["user_id"], "left").withColumns(
            leave_one_out_counts
        ),
        F.col("refunded"),
        _build_features(base_rate),
        fallback={linear.INTERCEPT: math.log(base_rate / (1 - base_rate))},
    )
    parameters_df = linear.parameters_to_df(
        store.spark, parameters | {"base_rate": base_rate}
    )
    store.commit(replace={PARAMETERS: parameters_df, USER_HISTORIES: histories})
