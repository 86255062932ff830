"""Increase parallelism for many small jobs or for small, compute-heavy DataFrames."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from contextvars import copy_context
from threading import Event, Semaphore

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8


def repartition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key with an explicit count so AQE does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    after: Callable[..., Iterable] = lambda _item: (),
) -> list:
    """Run a Spark action for each item concurrently and return the results in input order.

    ``after`` returns an item's dependencies, which must precede it in ``items``. The first failure
    is raised once all independent actions have finished. No new actions start after an interrupt.
    """
    items, futures = list(items), []
    semaphore = Semaphore(MAX_CONCURRENT_JOBS)
    stop_event = Event()

    def run_item(item: object) -> object:
        for dependency in after(item):
            futures[items.index(dependency)].result()
        with semaphore:
            return None if stop_event.is_set() else action(item)

    with ThreadPoolExecutor(len(items) or 1) as pool:
        try:
            for item in items:
                task = inheritable_thread_target(spark)(run_item)
                futures.append(pool.submit(copy_context().run, task, item))
            wait(futures)
        finally:
            stop_event.set()
    return [future.result() for future in futures]
