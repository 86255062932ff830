"""Tests for model accuracy on holdout data and for leakage of future data."""

import math
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from railmill.functions.times import timestamp
from railmill.models import DEFAULT_TRAIN_BEFORE
from railmill.models.arrival_delay import arrival_delay_model
from railmill.models.cancellation_risk import cancellation_risk_model
from railmill.models.demand_forecast import passenger_demand_forecast
from railmill.sources.railway import open_railway
from railmill.sources.schemas import RAW_TABLES
from tests import builders as make
from tests.support import query, collect_tuples

END_DELAYS_SQL = """
    with delay as (
        select schedule_train_id as train_id, schedule_starting_ts as starting_ts, station_id,
               last(coalesce(delay_minutes, 0) order by reported_time, report_id) as minutes
        from live_train_status group by all)
    select distinct train_id, starting_ts, leaving.minutes, arriving.minutes
    from schedules
    join delay leaving using (train_id, starting_ts)
    join delay arriving using (train_id, starting_ts)
    where leaving.station_id = source_station_id and arriving.station_id = destination_station_id
      and source_station_id <> destination_station_id"""

ZONE_DAYS_SQL = """
    with trips as (
        select distinct tickets.*, zone_id, schedule_starting_ts::date as day
        from tickets join stations on station_id = boarding_station)
    select zone_id, day, coalesce(sum(passenger_count) filter (booking_ts < day - 7), 0),
           coalesce(sum(passenger_count), 0)
    from (select distinct zone_id, date '2026-03-02' + unnest(range(62))::int as day from stations)
    left join trips using (zone_id, day)
    group by all"""


def load_modified_tables(spark, folder, table_name, transform):
    """Load all raw tables from ``folder``, applying ``transform`` to the named table."""
    railway = open_railway(spark, folder)
    tables = {table: railway.delivered(table) for table in RAW_TABLES}
    return tables | {table_name: transform(tables[table_name])}


def predictions_by_key(rows, key_length):
    return {row[:key_length]: row[-1] for row in rows}


def mean_absolute_error(pairs):
    return pd.Series([abs(actual - predicted) for actual, predicted in pairs]).mean()


def test_arrival_delay_model_beats_median_baseline_without_leakage(
    spark, sample, output
):
    examples = query(sample, END_DELAYS_SQL)
    median = pd.Series(
        row[3] for row in examples if row[1] < DEFAULT_TRAIN_BEFORE
    ).median()
    predictions = collect_tuples(arrival_delay_model(spark, sample, output_dir=output))
    holdout = [row for row in examples if row[1] >= DEFAULT_TRAIN_BEFORE]
    assert sorted(row[:4] for row in predictions) == sorted(holdout)
    mae = mean_absolute_error(row[3:] for row in predictions)
    assert mae < 0.5 * mean_absolute_error((row[3], median) for row in predictions)
    assert mae < mean_absolute_error((row[3], row[2]) for row in predictions)

    def inflate_downstream_delays(reports):
        source_stations = spark.read.parquet(f"{sample}/schedules.parquet").selectExpr(
            "train_id schedule_train_id",
            "starting_ts schedule_starting_ts",
            "source_station_id",
        )
        is_holdout = F.col("schedule_starting_ts") >= timestamp(DEFAULT_TRAIN_BEFORE)
        should_inflate = is_holdout & (
            F.col("station_id") != F.col("source_station_id")
        )
        delay = F.when(should_inflate, 999).otherwise(F.col("delay_minutes"))
        joined = reports.join(source_stations, source_stations.columns[:2])
        return joined.withColumn("delay_minutes", delay).select(reports.columns)

    tables = load_modified_tables(
        spark, sample, "live_train_status", inflate_downstream_delays
    )
    perturbed = arrival_delay_model(spark, tables)
    assert predictions_by_key(collect_tuples(perturbed), 2) == pytest.approx(
        predictions_by_key(predictions, 2), abs=1e-6
    )
    rescored = arrival_delay_model(spark, sample, output_dir=output, retrain=False)
    assert sorted(collect_tuples(rescored)) == sorted(predictions)


def test_cancellation_risk_model_meets_auc_threshold_without_leakage(spark, sample):
    predictions = collect_tuples(cancellation_risk_model(spark, sample))
    holdout_sql = """select distinct pnr, pnr in (select pnr from ticket_refunds),
                schedule_starting_ts < '2026-05-03 12:00:00'
                from tickets where schedule_starting_ts >= '2026-04-13'"""
    assert sorted(row[:3] for row in predictions) == sorted(query(sample, holdout_sql))
    tickets = pd.DataFrame(predictions, columns=["pnr", "refunded", "departed", "risk"])
    departed = tickets[tickets.departed]
    num_positive = departed.refunded.sum()
    num_negative = (~departed.refunded).sum()
    auc = (
        departed.risk.rank()[departed.refunded].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc > 0.72
    assert departed.risk.mean() == pytest.approx(departed.refunded.mean(), abs=0.02)

    pnrs = spark.createDataFrame([row[:1] for row in predictions], "pnr string")
    tables = load_modified_tables(
        spark, sample, "ticket_refunds", lambda df: df.join(pnrs, "pnr", "anti")
    )
    perturbed = collect_tuples(cancellation_risk_model(spark, tables))
    assert predictions_by_key(perturbed, 1) == pytest.approx(
        predictions_by_key(predictions, 1), abs=1e-9
    )


def test_demand_forecast_beats_zone_mean_baseline_without_leakage(spark, sample):
    examples = query(sample, ZONE_DAYS_SQL)
    holdout_start = DEFAULT_TRAIN_BEFORE.date()
    means = (
        pd.DataFrame(row for row in examples if row[1] < holdout_start)
        .groupby(0)[3]
        .mean()
    )
    predictions = collect_tuples(passenger_demand_forecast(spark, sample))
    holdout = [row for row in examples if row[1] >= holdout_start]
    assert sorted(row[:4] for row in predictions) == sorted(holdout)
    baseline_mae = mean_absolute_error((row[3], means[row[0]]) for row in predictions)
    assert mean_absolute_error(row[3:] for row in predictions) < 0.65 * baseline_mae

    day = date(2026, 4, 20)
    is_available = (F.col("booking_ts").cast("date") < day - timedelta(days=7)) | (
        F.col("schedule_starting_ts") < timestamp(DEFAULT_TRAIN_BEFORE)
    )
    tables = load_modified_tables(
        spark, sample, "tickets", lambda df: df.where(is_available)
    )
    perturbed = [
        row
        for row in collect_tuples(passenger_demand_forecast(spark, tables))
        if row[1] <= day
    ]
    expected = [row for row in predictions if row[1] <= day]
    assert predictions_by_key(perturbed, 2) == pytest.approx(
        predictions_by_key(expected, 2), abs=1e-9
    )


@pytest.mark.parametrize("train_before", [DEFAULT_TRAIN_BEFORE, datetime(2000, 1, 1)])
@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (arrival_delay_model, math.inf),
        (cancellation_risk_model, 1),
        (passenger_demand_forecast, math.inf),
    ],
)
def test_predictions_stay_in_range_with_dirty_or_empty_training_data(
    spark, awkward, model, highest, train_before
):
    predictions = collect_tuples(model(spark, awkward, train_before=train_before))
    assert predictions
    assert all(0 <= row[-1] < highest for row in predictions)


def test_scores_in_progress_runs_and_future_dates(spark, make_railway):
    folder = make_railway(
        **make.valid_tables(live_train_status=[make.report(delay_minutes=9)])
    )
    predictions = arrival_delay_model(spark, folder, include_running=True)
    assert collect_tuples(predictions) == [("T1", make.START, 9, None, 9.0)]

    day = make.START.date()
    forecast = passenger_demand_forecast(
        spark, folder, now=datetime(2026, 4, 8), last_day=day
    )
    assert max(collect_tuples(forecast)) == ("Z1", day, 1, 1, 1.0)


def test_scoring_without_retraining_requires_saved_model(spark, awkward, output):
    with pytest.raises(FileNotFoundError, match="train the model first"):
        cancellation_risk_model(spark, awkward, output_dir=output, retrain=False)
