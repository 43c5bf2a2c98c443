"""Helpers for SparkSession setup, shared scratch storage and concurrent Spark actions."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings; any other session also works."""
    builder = SparkSession.builder.appName("carelens")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="carelens-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/carelens-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def get_int_setting(df: DataFrame, name: str, default: int) -> int:
    """Read an integer config value from the DataFrame's session."""
    return int(df.sparkSession.conf.get(name, str(default)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return get_int_setting(df, "spark.sql.shuffle.partitions", 200)


def repartition_for_compute(
    df: DataFrame, key: str, target_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions ahead of compute-heavy work.

    Adaptive query execution sizes partitions by bytes, which would leave such work with too few
    tasks. For small inputs, ``target_partitions`` caps the partition count at that value or the
    default parallelism, whichever is greater.
    """
    num_partitions = get_shuffle_partitions(df)
    if target_partitions is not None:
        num_partitions = min(
            num_partitions,
            max(target_partitions, df.sparkSession.sparkContext.defaultParallelism),
        )
    return df.repartition(num_partitions, key)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def cache_per_worker(spark: SparkSession, loader: Callable, *args) -> Callable:
    """Return a function that tasks call to get ``loader(*args)``, computed once per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size. Workers reuse the
    broadcast value across tasks, so the loaded object is cached inside it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_load():
        cache = broadcast.value
        if "loaded" not in cache:
            cache["loaded"] = loader(*cache["arguments"])
        return cache["loaded"]

    return get_or_load


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 6
) -> list:
    """Run one Spark action per item, ``max_workers`` at a time, so small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
