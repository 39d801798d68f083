"""Spark sessions tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, a task aggregating sketches or sets falls back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a Python call site for every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_submit_session(app_name: str) -> SparkSession:
    """Return a session that takes its master and resource settings from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_local_session(
    cores: int | str = "*", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    local_settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyloom")
    return builder.config(
        map={**SETTINGS, **local_settings, **(overrides or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
