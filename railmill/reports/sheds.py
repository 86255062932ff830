"""Reports on maintenance sheds and their assigned locomotives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmill.entities.places import divisions
from railmill.functions.amounts import percent
from railmill.operators.joins import join_skewed
from railmill.operators.narrowing import FilterValues, narrow
from railmill.operators.ranking import first_per_key
from railmill.sources.railway import Source, open_railway


def shed_locomotives(
    spark: SparkSession, source: Source, *, sheds: FilterValues = None
) -> DataFrame:
    """Return the locomotives of each shed; an empty shed has one row with a null ``loco_id``.

    Locomotives shared by multiple trains are deduplicated, keeping the lowest train id's row.
    """
    trains = open_railway(spark, source).padded("trains")
    locomotives = trains.select(
        "train_id",
        "loco_id",
        "shed.shed_id",
        "shed.shed_name",
        "shed.shed_type",
        "loco_class",
    ).withColumn("empty_shed", F.when(F.col("loco_id").isNull(), F.col("shed_id")))
    deduplicated = first_per_key(locomotives, ["loco_id", "empty_shed"], "train_id")
    shed_assignments = deduplicated.filter(F.col("shed_id").isNotNull())
    filtered = narrow(shed_assignments, sheds, "shed_id").drop("train_id", "empty_shed")
    return filtered.orderBy("shed_id", "loco_id")


def shed_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shed's locomotive count and capacity utilisation.

    ``free_places`` is negative for sheds that are over capacity.
    """
    loco_count = F.col("locomotives")
    capacity = F.col("capacity")
    return (
        open_railway(spark, source)
        .padded("trains")
        .select("train_id", "loco_id", "shed.*")
        .filter(F.col("shed_id").isNotNull())
        .groupBy("shed_id")
        .agg(
            F.min(F.struct("train_id", "shed_name", "shed_type", "capacity")).alias(
                "shed"
            ),
            F.count_distinct("loco_id").alias("locomotives"),
        )
        .select("shed_id", "shed.*", "locomotives")
        .drop("train_id")
        .withColumn("free_places", capacity - loco_count)
        .withColumn(
            "utilisation_percent", F.when(capacity > 0, percent(loco_count, capacity))
        )
    )


def inactive_locomotives_by_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, inactive and under-inspection locomotives by shed zone."""
    railway = open_railway(spark, source)
    trains = (
        railway.padded("trains")
        .dropna(subset="loco_id")
        .select("loco_id", "train_status", "shed.division_id", "shed.inspection_flag")
    )
    return (
        join_skewed(trains, divisions(railway), ["division_id"])
        .groupBy("zone_id", "zone_name", "loco_id")
        .agg(
            F.bool_or(~F.col("train_status").eqNullSafe("Active")).alias("inactive"),
            F.bool_or("inspection_flag").alias("inspected"),
        )
        .groupBy("zone_id", "zone_name")
        .agg(
            F.count("*").alias("locomotives"),
            F.count_if("inactive").alias("inactive_locomotives"),
            F.count_if("inspected").alias("under_inspection"),
        )
    )
