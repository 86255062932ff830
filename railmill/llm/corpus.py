"""Document table helpers shared by several operators."""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railmill.sources.scratch import materialise


def read_table(
    spark: SparkSession, directory: str | os.PathLike, name: str
) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system that Spark supports."""
    return spark.read.parquet(f"{os.fspath(directory).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per id, so that results can reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``content_col``
    is kept, with ties broken by a row hash. The duplicate check reads only the id column, which
    avoids shuffling the content when ids are already unique.
    """
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return df
    row_struct = F.struct("*")
    selected_row = F.max_by(
        row_struct, F.struct(content_col, F.xxhash64(F.to_json(row_struct)))
    )
    return df.groupBy(id_col).agg(selected_row.alias("row")).select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (cast to long) and ``text``, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text"))


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of ``text`` in bytes, plus a small per-row overhead."""
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return docs.agg(F.sum(row_bytes)).first()[0] or 0


def sample_training_data(
    docs: DataFrame, targets: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a bounded stratified sample with ``doc_id``, ``text``, ``target`` and ``weight``.

    ``targets`` maps each ``doc_id`` to a ``target`` in [0, 1]. Null targets are ignored, and the
    rest are averaged per id. Each class (below 0.5, and 0.5 or above) gets half of both limits, so
    the minority class stays represented. ``weight`` is the class size divided by its sample size.
    Documents are sampled in order of their id hash and are never truncated.
    """
    docs = select_texts_by_id(docs)
    sizes = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    )
    targets = targets.groupBy("doc_id").agg(F.avg("target").alias("target")).dropna()
    labelled = materialise(sizes.join(targets, "doc_id"))

    is_positive = F.col("target") >= 0.5
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    class_sizes = dict(labelled.groupBy(is_positive).count().collect())

    def sample_class(label: bool) -> DataFrame:
        eligible = labelled.filter(
            (is_positive == label) & (F.col("bytes") <= max_bytes // 2)
        )
        candidates = eligible.orderBy(*sort_keys).limit(max_documents // 2)
        with_running_bytes = candidates.withColumn(
            "filled", F.sum("bytes").over(Window.orderBy(*sort_keys))
        )
        weight = class_sizes.get(label, 0) / F.count("*").over(Window.partitionBy())
        sampled = with_running_bytes.filter(F.col("filled") <= max_bytes // 2)
        return sampled.select("doc_id", "target", weight.alias("weight"))

    # Safe to broadcast: the sample has at most max_documents narrow rows.
    return docs.join(
        F.broadcast(sample_class(False).unionByName(sample_class(True))), "doc_id"
    )
