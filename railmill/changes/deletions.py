"""Delete trains, tickets and sheds from the raw tables, cascading to dependent rows.

Other jobs can read the remaining rows through :class:`~railmill.sources.changed.OverlayRailway`.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database.catalog import LOCOMOTIVE, MAINTENANCE_SHED, TRAIN
from railmill.database.unfolding import get_normalised_rows
from railmill.entities.runs import rename_run_columns
from railmill.entities.stock import coaches, seat_count
from railmill.functions.amounts import or_zero
from railmill.functions.times import timestamp
from railmill.operators.combining import count_rows, union_all
from railmill.operators.joins import flag_among, join_skewed
from railmill.operators.narrowing import narrow
from railmill.sources import schemas
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import RUN_KEY, SCHEDULED_RUN_KEY
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore


def train_delete_cascade(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    status: str = "Withdrawn",
) -> DataFrame:
    """Delete withdrawn trains with their runs, reports, coaches, seats and maintenance records.

    A train still referenced by a ticket, passenger or crew member is blocked, and none of its rows
    are deleted. Writes the remaining rows, deduplicated, in the raw schema. Returns each withdrawn
    train with a blocked flag and counts of its cascaded deletes.
    """
    railway = open_railway(spark, source)
    store = _open_output_store(spark, output_dir)
    railway.verify("trains", "schedules", "live_train_status", "maintenance_records")
    withdrawn_df = (
        railway.rows("trains")
        .filter(F.col("train_status") == status)
        .select("train_id")
    )
    outcomes_df = materialise(
        flag_among(
            withdrawn_df, "blocked", ["train_id"], _find_referenced_trains(railway)
        )
    )
    deleted_trains_df = outcomes_df.filter(~F.col("blocked")).select("train_id")
    deleted_runs_df = materialise(
        narrow(railway.keys("schedules"), deleted_trains_df, "train_id")
    )

    retained_by_table = {
        table: railway.rows(table.name).join(deleted_trains_df, "train_id", "left_anti")
        for table in (schemas.TRAINS, schemas.SCHEDULES, schemas.MAINTENANCE_RECORDS)
    }
    retained_by_table[schemas.LIVE_TRAIN_STATUS] = railway.rows(
        "live_train_status"
    ).join(
        deleted_runs_df.toDF(*SCHEDULED_RUN_KEY), list(SCHEDULED_RUN_KEY), "left_anti"
    )
    for delete_counts_df in _count_cascaded_deletes(
        railway, deleted_trains_df, deleted_runs_df
    ):
        outcomes_df = outcomes_df.join(delete_counts_df, "train_id", "left")
    outcomes_df = materialise(outcomes_df)
    store.commit(replace=retained_by_table)
    return outcomes_df.select(
        "train_id", "blocked", *map(or_zero, outcomes_df.columns[2:])
    )


def _find_referenced_trains(railway: Railway) -> DataFrame:
    ticketed_runs_df = (
        rename_run_columns(railway.delivered("tickets")).select(*RUN_KEY).distinct()
    )
    crew_train_ids = F.array("driver.train_id", "guard.train_id")
    reference_dfs = (
        ticketed_runs_df.join(railway.keys("schedules"), list(RUN_KEY)).select(
            "train_id"
        ),
        railway.delivered("passengers").select("train_id"),
        railway.rows("staff").select(F.explode(crew_train_ids).alias("train_id")),
    )
    return union_all(reference_dfs).distinct()


def _count_cascaded_deletes(
    railway: Railway, trains_df: DataFrame, runs_df: DataFrame
) -> list[DataFrame]:
    """Return per-train counts of the cascaded deletes for ``trains_df`` and ``runs_df``."""
    reports_df = narrow(
        rename_run_columns(railway.rows("live_train_status", *SCHEDULED_RUN_KEY)),
        runs_df,
        *RUN_KEY,
    )
    coaches_df = coaches(
        narrow(railway.rows("trains", "coaches"), trains_df, "train_id")
    )
    maintenance_df = railway.rows("maintenance_records", "train_id", "staff_ids")
    maintenance_df = narrow(maintenance_df, trains_df, "train_id")
    crew_size = F.array_size(F.array_distinct(F.array_compact("staff_ids")))
    return [
        runs_df.groupBy("train_id").agg(F.count("*").alias("runs_deleted")),
        reports_df.groupBy("train_id").agg(
            F.count("report_id").alias("reports_deleted")
        ),
        coaches_df.groupBy("train_id").agg(
            F.count("*").alias("coaches_deleted"),
            F.sum(seat_count()).alias("seats_deleted"),
        ),
        maintenance_df.groupBy("train_id").agg(
            F.count("*").alias("records_deleted"),
            F.sum(crew_size).alias("assignments_deleted"),
        ),
    ]


def ticket_purge_cascade(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    before: datetime = datetime(2026, 4, 1),
) -> DataFrame:
    """Purge tickets for runs that started ``before`` a cut-off, with their passengers and refunds.

    Payments are retained, as are orphaned passengers and refunds. Writes the remaining rows,
    deduplicated, in the raw schema, and returns deleted and retained row counts per table.
    """
    railway = open_railway(spark, source)
    store = _open_output_store(spark, output_dir)
    railway.verify("tickets", "passengers", "ticket_refunds")
    is_expired = F.col("schedule_starting_ts") < timestamp(before)
    purged_pnrs_df = (
        railway.delivered("tickets").filter(is_expired).select("pnr").distinct()
    )
    retained_by_table = {schemas.TICKETS: railway.rows("tickets").filter(~is_expired)}
    for table in (schemas.PASSENGERS, schemas.TICKET_REFUNDS):
        retained_by_table[table] = join_skewed(
            railway.rows(table.name), purged_pnrs_df, ["pnr"], "left_anti"
        )
    source_keys_by_table = {
        table.name: railway.keys(table.name) for table in retained_by_table
    }
    source_counts_df = materialise(
        count_rows(source_keys_by_table, "table_name", "rows_before")
    )
    store.commit(replace=retained_by_table)

    written_by_table = {table.name: store.read(table) for table in retained_by_table}
    return (
        source_counts_df.join(
            count_rows(written_by_table, "table_name", "rows_kept"), "table_name"
        )
        .withColumn("rows_deleted", F.col("rows_before") - F.col("rows_kept"))
        .select("table_name", "rows_before", "rows_deleted", "rows_kept")
    )


def shed_closure(
    spark: SparkSession,
    source: Source,
    *,
    sheds: DataFrame | Iterable[str],
    output_dir: Folder = None,
) -> DataFrame:
    """Delete the given maintenance sheds and set their locomotives' ``shed_id`` to null.

    Writes the locomotive table and the remaining sheds, and returns each train's shed before
    and after the delete.
    """
    if sheds is None:
        raise ValueError("name the sheds to close")
    railway = open_railway(spark, source)
    store = _open_output_store(spark, output_dir)
    railway.verify("trains")
    all_sheds_df = get_normalised_rows(railway, MAINTENANCE_SHED)
    closed_sheds_df = materialise(
        narrow(all_sheds_df, sheds, "shed_id").select("shed_id")
    )

    def nullify_closed_shed_ids(df: DataFrame) -> DataFrame:
        flagged_df = flag_among(df, "detached", ["shed_id"], closed_sheds_df)
        return flagged_df.withColumn(
            "shed_id", F.when(~F.col("detached"), F.col("shed_id"))
        )

    trains_df = railway.rows("trains").select(
        "train_id",
        "loco_id",
        "shed.shed_id",
        F.col("shed.shed_id").alias("old_shed_id"),
    )
    store.commit(
        replace={
            LOCOMOTIVE: nullify_closed_shed_ids(
                get_normalised_rows(railway, LOCOMOTIVE)
            ),
            MAINTENANCE_SHED: all_sheds_df.join(
                closed_sheds_df, "shed_id", "left_anti"
            ),
        }
    )
    return nullify_closed_shed_ids(trains_df).select(
        "train_id", "loco_id", "old_shed_id", "shed_id", "detached"
    )


def _open_output_store(spark: SparkSession, output_dir: Folder) -> TableStore:
    store = TableStore(spark, output_dir)
    if TRAIN in store:
        raise ValueError(
            f"{store.folder} holds a database; delete from it with database_delete"
        )
    return store
