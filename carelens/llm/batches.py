"""Apply vectorized functions to documents in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.llm.arrays import lengths_to_offsets, run_start_mask

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so the row count stays bounded for very short texts.
ROW_BYTES = 64


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``limit`` bytes each. A row is never split, however large."""
    slice_ids = lengths_to_offsets(sizes + ROW_BYTES)[:-1] // limit
    return pairwise([*np.flatnonzero(run_start_mask(slice_ids)), len(sizes)])


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in slice_bounds(sizes, limit):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to ``text`` and return the ``keep`` columns, then the ``output_ddl`` columns.

    ``func`` receives a slice of texts and returns one array per output column.
    """
    schema = StructType([*docs.select(*keep).schema, *StructType.fromDDL(output_ddl)])
    output_types = to_arrow_schema(StructType.fromDDL(output_ddl)).types

    def map_batches(batches):
        for batch in slice_text_batches(batches, limit):
            typed_outputs = zip(func(batch["text"]), output_types, strict=True)
            output_arrays = [
                pa.array(values).cast(arrow_type)
                for values, arrow_type in typed_outputs
            ]
            yield pa.record_batch(
                [*(batch[name] for name in keep), *output_arrays], names=schema.names
            )

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(map_batches, schema)


def transform_preserving_columns(
    docs: DataFrame,
    input_columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and return only the original columns of ``docs``.

    Columns not in ``input_columns`` are temporarily renamed, so they cannot collide with columns
    that the transform adds.
    """
    aliases = [
        name if name in input_columns else f"_column_{n}"
        for n, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))
