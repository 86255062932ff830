"""Station, division and zone dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmill.operators.ranking import first_per_key
from railmill.sources.railway import Railway


def divisions(railway: Railway) -> DataFrame:
    """Return each division's name and zone, taken from the row with the smallest station id."""
    return _extract_areas(
        railway, "division_id", "division_name", "zone_id", "zone_name"
    )


def zones(railway: Railway) -> DataFrame:
    """Return each zone's name, taken from the row with the smallest station id."""
    return _extract_areas(railway, "zone_id", "zone_name")


def join_station(
    rows: DataFrame, railway: Railway, id_column: str, **attributes: str
) -> DataFrame:
    """Join station attributes on ``id_column``, each given as ``new_name="station column"``.

    Rows with no matching station are dropped. An attribute may overwrite the id column.
    """
    stations = railway.rows("stations").select(
        F.col("station_id").alias("_station_id"),
        *(F.col(attribute).alias(name) for name, attribute in attributes.items()),
    )
    keyed_rows = rows.withColumn("_station_id", F.col(id_column)).drop(*attributes)
    return keyed_rows.join(stations, "_station_id").drop("_station_id")


def _extract_areas(railway: Railway, key: str, *attributes: str) -> DataFrame:
    stations = (
        railway.padded("stations")
        .dropna(subset=key)
        .select("station_id", key, *attributes)
    )
    return first_per_key(stations, [key], "station_id").drop("station_id")
