"""Track the run settings and row counts of an output directory."""

import json
from collections.abc import Collection, Mapping, Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railmill.operators.combining import sum_by_label
from railmill.sources import files
from railmill.sources.store import Folder, resolve_output_folder


def claim_output(
    spark: SparkSession, output_dir: Folder, job_name: str, *inputs: object
) -> str:
    """Record the run settings in the output directory, or verify that they match the stored ones.

    Reruns keep completed results, so a different input or time would silently mix two runs.
    """
    folder = resolve_output_folder(spark, output_dir)
    settings = [job_name, *map(str, inputs)]
    if not files.exists(spark, f"{folder}/_run"):
        with files.publishing(spark, folder, "_run") as staging_dir:
            files.write_text(
                spark, f"{staging_dir}/settings.json", json.dumps(settings)
            )
    stored_settings = json.loads(files.read_text(spark, f"{folder}/_run/settings.json"))
    if stored_settings != settings:
        raise ValueError(
            f"{folder} holds the run {stored_settings}; use another folder for {settings}"
        )
    return folder


def describe(option: object) -> object:
    """Return a canonical form of an option; a DataFrame becomes its row count and checksum."""
    if isinstance(option, DataFrame):
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28,0)")
        return "{} rows with checksum {}".format(
            *option.agg(F.count("*"), F.sum(row_hash)).first()
        )
    if isinstance(option, Mapping):
        return {name: describe(option[name]) for name in sorted(option)}
    return sorted(map(repr, option)) if isinstance(option, Set) else option


def count_published(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    label_col: str,
    count_col: str = "row_count",
) -> DataFrame:
    """Count the rows in each named subdirectory in a single scan that reads no data columns."""
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    counts_per_file = (
        reader.parquet(*(f"{folder}/{name}" for name in names))
        .groupBy(F.col("_metadata.file_path").alias("path"))
        .agg(F.count("*").alias(count_col))
    )
    subfolder = F.regexp_extract("path", f".*/({'|'.join(names)})/", 1)
    return sum_by_label(
        counts_per_file.select(subfolder.alias(label_col), count_col), label_col, names
    )
