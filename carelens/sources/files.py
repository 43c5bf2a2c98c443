"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from carelens.session import new_scratch_path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder shared by all executors and delete it on exit."""
    folder = new_scratch_path(spark)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not make the new folder {folder}")
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def change_extension(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename Spark output files from ``old_ext`` to ``new_ext`` to match their actual format."""
    for name in list_folder(spark, folder):
        if name.endswith(old_ext):
            fs, source = _resolve_hadoop_path(spark, f"{folder}/{name}")
            _, target = _resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix(old_ext)}{new_ext}"
            )
            if not fs.rename(source, target):
                raise OSError(f"could not rename {name} in {folder}")
