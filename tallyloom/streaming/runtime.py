"""Sources and sinks shared by the streaming jobs.

The jobs do not use watermarks, because rows can arrive weeks late and must not be dropped. State
therefore grows with the data and is stored in RocksDB rather than on the executor heap.
"""

import hashlib
import math
import threading
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyloom.operators.skew import get_shuffle_partitions
from tallyloom.session import session_settings
from tallyloom.sources import filesystem
from tallyloom.sources.schemas import SCHEMAS
from tallyloom.sources.stored import VersionedTable
from tallyloom.sources.tables import read_table, resolve_table_path

# State store defaults, used unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Limits the work lost to an interruption. Large backfills may use more micro-batches than requested as a result.
MAX_FILES_PER_BATCH = 2000

# A query copies the session config at startup, so overrides are applied only while it starts.
_settings_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def preaggregate_duplicates(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows within each Arrow batch, recording each row's count in `copies`.

    Streaming joins and deduplication have no map-side combine, so every duplicate of a row
    would otherwise be shuffled to the same state partition.

    If `keys` is given, the distinct rows of each key are also collapsed into one, with the non-key columns and
    `copies` as parallel arrays. Even for a hot key, an output row covers at most one Arrow batch.
    """
    fields = [*df.schema, StructField("copies", LongType())]
    array_columns = [field.name for field in fields if keys and field.name not in keys]
    schema = StructType(
        [
            StructField(f.name, ArrayType(f.dataType)) if f.name in array_columns else f
            for f in fields
        ]
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            aggregated = groups.aggregate([([], "count_all")]).rename_columns(
                {"count_all": "copies"}
            )
            if keys:
                collected = aggregated.group_by(keys, use_threads=False).aggregate(
                    [(name, "list") for name in array_columns]
                )
                aggregated = collected.rename_columns(
                    {f"{name}_list": name for name in array_columns}
                )
            yield from aggregated.select(schema.names).to_batches()

    return df.mapInArrow(aggregate_batches, schema)


def start_upsert_stream(
    updates_df: DataFrame,
    table: VersionedTable,
    interval: str | None,
    own_partitioning: bool = False,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that change in each micro-batch.

    The rows contain totals rather than increments, so replaying a micro-batch after a restart is idempotent.

    With `own_partitioning`, stateful operators reuse an upstream `repartition` on a subset of their keys.
    That `repartition` then determines the state partitioning and must never change for an existing checkpoint.
    """
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return _start_query(
        updates_df.sparkSession, writer, table.path, interval, own_partitioning
    )


def start_append_stream(
    df: DataFrame, path: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return _start_query(
        df.sparkSession,
        df.writeStream.format("parquet").option("path", path),
        path,
        interval,
    )


def await_all_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    start_job: Callable[..., list[StreamingQuery]],
    num_batches: int,
    output_dir: str,
) -> None:
    """Run a streaming job over all available source data in roughly `num_batches` micro-batches.

    `start_job` receives one stream per table and `output_dir`. Subsequent calls resume from the checkpoint and
    process only newly added files. The number of state partitions is fixed by `spark.sql.shuffle.partitions`
    on the first run, so set it for the size the state is expected to reach.
    """
    streams = [
        _replay_table_as_stream(spark, data_dir, name, num_batches, output_dir)
        for name in table_names
    ]
    await_all_queries(start_job(*streams, output_dir=output_dir))


def _replay_table_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int,
    output_dir: str,
) -> DataFrame:
    """Stream a table's directory in place. A single file cannot be streamed, so it is first copied into chunks."""
    df = read_table(spark, data_dir, table_name)
    path = resolve_table_path(spark, data_dir, table_name)
    file_signature = filesystem.get_file_signature(spark, path)
    _validate_checkpoint_source(
        spark, f"{output_dir}/origins/{table_name}", path, file_signature
    )
    if file_signature:
        replay_table = VersionedTable(
            spark, f"{output_dir}/replay/{table_name}", df.schema.toDDL()
        )
        if not replay_table.latest():
            replay_table.replace(df, rows_per_file=math.ceil(df.count() / num_batches))
        df = replay_table.read()
        path = replay_table.latest().path
    files_per_batch = max(math.ceil(len(df.inputFiles()) / num_batches), 1)
    return read_parquet_stream(
        spark, path, table_name, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def _validate_checkpoint_source(
    spark: SparkSession, marker_dir: str, path: str, file_signature: str | None
) -> None:
    """Record the source's fingerprint, and raise if it has changed since the first run.

    Checkpoints track files by path, so they cannot tell old rows from new once the source is moved or rewritten.
    """
    fingerprint = hashlib.sha256(
        f"{filesystem.qualify_path(spark, path)} {file_signature}".encode()
    ).hexdigest()
    if filesystem.list_names(spark, marker_dir) not in ([], [fingerprint]):
        raise ValueError(
            f"{path} was replaced or moved since this job began. Run it anew with another output_dir."
        )
    filesystem.make_folder(spark, f"{marker_dir}/{fingerprint}")


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    sink_path: str,
    interval: str | None,
    own_partitioning: bool = False,
) -> StreamingQuery:
    """Start or resume a query, triggering every `interval` or using `availableNow` if no interval is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = f"{sink_path}.checkpoint"
    with _settings_lock:
        state_settings = {
            key: spark.conf.get(key, default) for key, default in STATE_SETTINGS.items()
        }
        if own_partitioning:
            state_settings |= _get_custom_partitioning_settings(spark, checkpoint_dir)
        with session_settings(spark, state_settings):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )


def _get_custom_partitioning_settings(
    spark: SparkSession, checkpoint_dir: str
) -> dict[str, str]:
    """Return settings that let a query's `repartition` control state partitioning consistently across restarts.

    Spark warns against disabling strict distribution, because a restart with different settings could route rows to
    partitions that lack their state. Those settings are therefore pinned here, with the partition count from the
    first run recorded in the checkpoint directory.
    """
    marker_dir = f"{checkpoint_dir}/partitions"
    if not filesystem.list_names(spark, marker_dir):
        filesystem.make_empty_file(
            spark, f"{marker_dir}/{get_shuffle_partitions(spark)}"
        )
    (num_partitions,) = filesystem.list_names(spark, marker_dir)
    return {
        "spark.sql.streaming.statefulOperator.useStrictDistribution": "false",
        "spark.sql.requireAllClusterKeysForDistribution": "false",
        "spark.sql.shuffle.partitions": num_partitions,
    }
