"""File and directory operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import fnmatch

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    # Look up the fully qualified name in one call; otherwise each dot triggers a full classpath search.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def list_matching(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the relative paths under a directory that match a glob pattern such as `load=*/month=*`."""
    first, _, rest = pattern.partition("/")
    names = fnmatch.filter(list_names(spark, directory), first)
    if not rest:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_matching(spark, f"{directory}/{name}", rest)
    ]


def get_file_signature(spark: SparkSession, path: str) -> str | None:
    """Return a signature of the file's size and modification time, or None for a directory."""
    fs, hadoop_path = _resolve(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else None
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory within the same file system. The destination must not exist."""
    (fs, src), (_, dst) = _resolve(spark, path), _resolve(spark, new_path)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"Could not move {path} to {new_path}.")
