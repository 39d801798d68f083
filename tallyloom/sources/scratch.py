"""Scratch space on the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def _get_application_dir_name(spark: SparkSession) -> str:
    return f"tallyloom-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`, grouped with the others of this application."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{_get_application_dir_name(spark)}/{prefix}-{uuid.uuid4().hex}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether the path is inside this application's scratch directory."""
    return _get_application_dir_name(spark) in path.split("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage as Parquet and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it also allows downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
