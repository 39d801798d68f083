"""Process a fixed list of tables concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_TABLES = 12

Outcome = TypeVar("Outcome")


def for_each_table(
    spark: SparkSession,
    process_table: Callable[[str], Outcome],
    table_names: Sequence[str],
) -> list[Outcome]:
    """Submit Spark jobs for multiple tables concurrently, so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_TABLES) as pool:
        # Each thread gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(process_table), name)
            for name in table_names
        ]
        return [future.result() for future in futures]
