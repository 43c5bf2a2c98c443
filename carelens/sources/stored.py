"""Parquet output tables with atomic writes, so an interrupted job cannot corrupt them.

Each write goes to a new numbered subfolder and is committed once Spark adds its ``_SUCCESS``
marker. Readers therefore always see a consistent snapshot, and a job can replace the same table
it reads. Nothing is overwritten or deleted: subfolders older than the last ``replace`` are
history that a retention policy may expire. Concurrent writers to a table are not supported.
"""

import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.operators.joins import KeySet
from carelens.operators.ranking import first_per_group
from carelens.session import create_literal_df
from carelens.sources import files
from carelens.sources.schemas import Table

# Pending upserts are merged at this count to keep reads cheap. The base data is rewritten only
# when they reach this fraction of its rows, so small upserts never rewrite a large table.
MAX_PENDING_UPSERTS, MAX_CHANGED_SHARE = 16, 0.25

_WRITE_NAME_PATTERN = re.compile(r"(\d+)-(replace|append|upsert|merge)(?:-(.+))?")


class _Write(NamedTuple):
    number: int
    mode: str
    label: str | None
    path: str

    @property
    def is_change(self) -> bool:
        return self.mode in ("upsert", "merge")


def _sanitize_label(label: str) -> str:
    return re.sub(r"[^A-Za-z0-9.-]", "_", label)


class _WriteLog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _started(self) -> list[_Write]:
        matches = map(
            _WRITE_NAME_PATTERN.fullmatch, files.list_folder(self.spark, self.folder)
        )
        return sorted(
            _Write(int(m[1]), m[2], m[3], f"{self.folder}/{m[0]}") for m in matches if m
        )

    def _is_finished(self, write: _Write) -> bool:
        return files.exists(self.spark, f"{write.path}/_SUCCESS")

    def _write(
        self, writer: DataFrameWriter, mode: str, label: str | None = None
    ) -> None:
        next_number = max((write.number for write in self._started()), default=0) + 1
        name = f"{next_number:08d}-{mode}" + (
            f"-{_sanitize_label(label)}" if label else ""
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(f"{self.folder}/{name}")


class StoredTable(_WriteLog):
    """A table that supports replace, append and, if it has a ``key``, upsert.

    Writes can be labelled so that a restarted job can identify its completed steps. For efficient
    lookups, set ``sorted_by`` to the lookup column, which is usually the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        super().__init__(spark, folder)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.key, self.sorted_by = list(key), sorted_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_finished, reversed(self._started())))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._is_step(write, label) for write in self._started())

    def read(self) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table reads as empty."""
        return self._overlay(self._layers(self._current()))

    def version(self) -> str:
        """Return the current version identifier, which changes with every committed write."""
        return f"version-{max((write.number for write in self._current()), default=0)}"

    def matching(self, keys: KeySet) -> DataFrame:
        """Look up rows by key, skipping unrelated Parquet pages if sorted by the lookup column."""
        range_filter = keys.enclosing_ranges()
        layers = self._layers(self._current())
        return keys.restrict(self._overlay([df.filter(range_filter) for df in layers]))

    def read_after(self, label: str) -> DataFrame:
        """Read the snapshot as of the last committed write with this label."""
        writes = self._started()
        last_index = max(
            i for i, write in enumerate(writes) if self._is_step(write, label)
        )
        return self._overlay(self._layers(self._in_force(writes[: last_index + 1])))

    def read_without(self, is_excluded: Callable[[str], bool]) -> DataFrame:
        """Read the table, ignoring writes with excluded labels so that those steps can be rerun."""
        included_writes = [
            write for write in self._started() if not is_excluded(write.label or "")
        ]
        return self._overlay(self._layers(self._in_force(included_writes)))

    def batches(self) -> list[DataFrame]:
        """Return one DataFrame per active write from the last replace onward, oldest first."""
        return [self._scan([write.path]) for write in self._current()]

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced, merged and uncommitted writes, which ``read`` ignores."""
        active_writes = set(self._current())
        return [write.path for write in self._started() if write not in active_writes]

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(self._conform(rows).write, "replace", label)

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows``, whose keys must be new, without modifying existing rows."""
        self._write(self._conform(rows).write, "append", label)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert or update by key, writing ``rows`` as a delta. Keys in ``rows`` must be unique."""
        if not self.key:
            raise ValueError("an upsert needs a table with a key")
        writes = self._current()
        if not writes:
            self.replace(rows, label)
        elif sum(write.is_change for write in writes) < MAX_PENDING_UPSERTS:
            self._write(self._conform(rows).write, "upsert", label)
        else:
            base_df, *delta_dfs = self._layers(writes)
            updates_df = self._overlay([*delta_dfs, self._conform(rows)])
            if (
                reduce(DataFrame.union, delta_dfs).count()
                < MAX_CHANGED_SHARE * base_df.count()
            ):
                self._rewrite(updates_df, "merge", label)
            else:
                self._rewrite(self._overlay([base_df, updates_df]), "replace", label)

    def compact(self, max_writes: int) -> None:
        """Compact the table into one folder if it has more than ``max_writes`` active writes."""
        if len(self._current()) > max_writes:
            self._rewrite(self.read(), "replace")

    def _rewrite(self, rows: DataFrame, mode: str, label: str | None = None) -> None:
        rows = rows.repartitionByRange(self.sorted_by) if self.sorted_by else rows
        self._write(self._conform(rows).write, mode, label)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _conform(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.schema.names)
        # DataFrame.to copies arrays element by element, even when their types already match.
        if rows.schema.toNullable() != self.schema:
            rows = rows.to(self.schema)
        return rows.sortWithinPartitions(self.sorted_by) if self.sorted_by else rows

    def _is_step(self, write: _Write, label: str) -> bool:
        return write.label == _sanitize_label(label) and self._is_finished(write)

    def _current(self) -> list[_Write]:
        return self._in_force(self._started())

    def _in_force(self, writes: Sequence[_Write]) -> list[_Write]:
        """Return committed writes from the last replace onward, except upserts already merged."""
        active_writes, seen_merge = [], False
        for write in reversed(writes):
            if (seen_merge and write.is_change) or not self._is_finished(write):
                continue
            active_writes.append(write)
            seen_merge |= write.mode == "merge"
            if write.mode == "replace":
                break
        return active_writes[::-1]

    def _layers(self, writes: Sequence[_Write]) -> list[DataFrame]:
        """Return the base layer (replace and append writes), then one delta layer per upsert."""
        base_df = self._scan([write.path for write in writes if not write.is_change])
        return [
            base_df,
            *(self._scan([write.path]) for write in writes if write.is_change),
        ]

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, keeping the latest row per key. The large base is only anti-joined."""
        base_df, *delta_dfs = layers
        if not delta_dfs:
            return base_df
        numbered_dfs = (
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(delta_dfs)
        )
        updates_df = reduce(DataFrame.union, numbered_dfs)
        unchanged_df = base_df.join(updates_df.select(self.key), self.key, "left_anti")
        if len(delta_dfs) > 1:
            updates_df = first_per_group(updates_df, self.key, [F.desc("_layer")])
        return updates_df.drop("_layer").unionByName(unchanged_df)


class DatePartitionedTable(_WriteLog):
    """A table partitioned by its ``as_of`` column, with dynamic partition overwrite semantics."""

    _PARTITION = "as_of_date"

    def dates(self) -> set[date]:
        """Return the dates that have a committed partition."""
        return set(self._partitions())

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``dates``, which must exist, or all partitions by default."""
        partition_paths = self._partitions()
        return self.spark.read.parquet(
            *(partition_paths[day] for day in dates or partition_paths)
        )

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace only the date partitions present in ``rows``."""
        rows = rows.withColumn(self._PARTITION, F.col("as_of"))
        self._write(rows.write.partitionBy(self._PARTITION), "upsert")

    def _partitions(self) -> dict[date, str]:
        prefix = f"{self._PARTITION}="
        return {
            date.fromisoformat(name.removeprefix(prefix)): f"{write.path}/{name}"
            for write in filter(self._is_finished, self._started())
            for name in files.list_folder(self.spark, write.path)
            if name.startswith(prefix)
        }


def get_stored_table(spark: SparkSession, folder: str, table: Table) -> StoredTable:
    """Return the ``StoredTable`` for a table definition under an output folder."""
    return StoredTable(spark, f"{folder}/{table.name}", table.ddl, key=[table.key])
