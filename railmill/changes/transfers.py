"""Transfer employees to new divisions and stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.database import catalog
from railmill.database.folding import is_database, get_lookup_source
from railmill.entities.places import divisions
from railmill.functions.amounts import or_zero
from railmill.functions.labels import first_matching_label
from railmill.operators.joins import flag_among, join_skewed
from railmill.sources.railway import Railway, Source, open_railway
from railmill.sources.schemas import STAFF, Table
from railmill.sources.scratch import materialise
from railmill.sources.store import Folder, TableStore

REJECTED_ORDERS = Table(
    "transfer_order_quarantine",
    {
        "staff_id": "string",
        "order_no": "int",
        "ordered_at": "timestamp_ntz",
        "division_id": "string",
        "station_id": "string",
        "outcome": "string",
    },
    key=("staff_id", "order_no", "ordered_at", "division_id", "station_id"),
)

_POSTING_COLUMNS = ("zone_id", "division_id", "station_id")


def staff_transfer_merge(
    spark: SparkSession,
    source: Source,
    *,
    output_dir: Folder = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Apply each employee's latest valid transfer order and write the updated staff table.

    Returns every employee's resulting posting. The zone is derived from the new division, and an
    order without a station sets the station to null. Orders with an unknown employee, division or
    station are quarantined. By default, orders are read from the staff records. If provided,
    ``orders`` must have the columns ``staff_id``, ``order_no``, ``ordered_at``, ``division_id`` and
    ``station_id``; the highest ``order_no`` breaks timestamp ties. If ``output_dir`` is a database,
    the source supplies only the orders, and staff and locations are read from the database.
    """
    source_railway = open_railway(spark, source)
    store = TableStore(spark, output_dir)
    railway = get_lookup_source(store, source_railway)
    railway.verify("staff", "stations")
    staff_df = railway.rows("staff")
    if orders is None:
        source_railway.verify("staff")
        exploded_orders = F.posexplode("transfer_orders").alias("order_no", "order")
        orders = (
            source_railway.rows("staff")
            .select("staff_id", exploded_orders)
            .select("*", "order.*")
        )
    orders = flag_among(orders, "has_staff", ["staff_id"], railway.keys("staff"))
    validated_df = materialise(_validate_orders(orders, railway))

    is_valid = F.col("outcome").isNull()
    order_summary_df = validated_df.groupBy("staff_id").agg(
        F.max(
            F.when(is_valid, F.struct("ordered_at", "order_no", *_POSTING_COLUMNS))
        ).alias("winner"),
        F.count("outcome").alias("rejected_orders"),
    )
    is_transferred = F.col("winner").isNotNull()
    posting_updates = {
        name: F.when(is_transferred, F.col("winner")[name]).otherwise(F.col(name))
        for name in _POSTING_COLUMNS
    }
    updated_df = materialise(
        staff_df.join(order_summary_df, "staff_id", "left").withColumns(posting_updates)
    )
    store.commit(
        replace={catalog.STAFF if is_database(store) else STAFF: updated_df},
        append={
            REJECTED_ORDERS: store.unseen(
                REJECTED_ORDERS, validated_df.filter(~is_valid)
            )
        },
    )
    return updated_df.select(
        "staff_id",
        *_POSTING_COLUMNS,
        is_transferred.alias("transferred"),
        or_zero("rejected_orders"),
    )


def _validate_orders(orders: DataFrame, railway: Railway) -> DataFrame:
    """Return orders with their target zone and rejection reason (null if valid)."""
    rejection_reason = first_matching_label(
        {
            "unknown_staff": ~F.col("has_staff"),
            "unknown_division": F.col("zone_id").isNull(),
            "unknown_station": F.col("station_id").isNotNull() & ~F.col("has_station"),
        }
    )
    zone_lookup_df = divisions(railway).select("division_id", "zone_id")
    return (
        join_skewed(orders, zone_lookup_df, ["division_id"], "left")
        .transform(flag_among, "has_station", ["station_id"], railway.keys("stations"))
        .withColumn("outcome", rejection_reason)
        .select(*REJECTED_ORDERS.columns, "zone_id")
    )
