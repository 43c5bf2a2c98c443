"""Lossless serialization of Arrow tables with a ``vector`` column, to shuffle rows in batches."""

import numpy as np
import pyarrow as pa

from carelens.functions.matrices import to_arrays, to_matrix


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a non-empty table to a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    options.use_threads = False
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: bytes) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def downcast_vectors(table: pa.Table) -> pa.Table:
    """Downcast a non-empty table's vectors to the smallest dtype that represents them exactly."""
    matrix = to_matrix(table["vector"], dtype=None)
    for dtype in (np.int8, np.int16, np.float32):
        with np.errstate(invalid="ignore", over="ignore"):
            downcast = matrix.astype(dtype)
        if np.array_equal(downcast, matrix):
            return table.set_column(
                table.column_names.index("vector"), "vector", to_arrays(downcast)
            )
    return table
