"""Helpers for running NumPy and Arrow code on text columns in batches of bounded byte size."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

# Keep batches small: each task holds several copies of a batch outside the JVM heap.
BATCH_BYTES = 6 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 1 << 10
SUM_BLOCK = 1 << 16
SUM_FAN_IN = 256


def prepare_workers(spark: SparkSession) -> None:
    """Add the driver's package path to the Python workers' PYTHONPATH and limit the Arrow batch size.

    On a cluster, install the package or ship it with `--py-files`. An explicitly configured batch size is preserved.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split `texts` at row boundaries into slices of about `size` bytes, replacing nulls with empty strings."""
    return (text_slice for (text_slice,) in slice_text_columns([texts], size))


def slice_text_columns(
    columns: Sequence[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Slice multiple text `columns` at the same row boundaries. See `slice_texts`."""
    columns = [pc.fill_null(texts.cast(pa.large_string()), "") for texts in columns]
    slice_ids = (
        np.cumsum(
            sum(pc.binary_length(texts).to_numpy() for texts in columns) + ROW_BYTES
        )
        // size
    )
    for start, stop in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(slice_ids)]
    ):
        yield [texts[start:stop] for texts in columns]


def make_text_udf(
    spark: SparkSession,
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `function` as an Arrow UDF. It must map a slice of texts to one value of type `returns` per text."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(function, slice_texts(texts, size))
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, returns)


def sum_over_partitions(
    rows: DataFrame,
    partitions: int,
    function: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    like: np.ndarray,
) -> np.ndarray:
    """Coalesce `rows` to at most `partitions` partitions, apply `function` to each, and sum the resulting arrays.

    `like` gives the arrays' shape and dtype. They are summed block by block on the executors, in a tree
    reduction with fan-in `SUM_FAN_IN`, so only the total is collected to the driver.
    """
    prepare_workers(rows.sparkSession)
    schema = "lane bigint, start bigint, block binary"
    dtype = like.dtype

    def to_record_batch(
        partition_id: int, start: int, block: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "lane": [partition_id],
                "start": [start],
                "block": [block.astype(dtype).tobytes()],
            }
        )

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = function(batches).ravel()
        for start in range(0, len(values), SUM_BLOCK):
            if (block := values[start : start + SUM_BLOCK]).any():
                yield to_record_batch(TaskContext.get().partitionId(), start, block)

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.frombuffer(block.as_buffer(), dtype)
            for batch in batches
            for block in batch["block"]
        )
        yield to_record_batch(
            *(part.as_py() for part in key), sum(blocks, np.float64(0))
        )

    sums_df = rows.coalesce(partitions).mapInArrow(compute_blocks, schema)
    while partitions > 1:
        partitions = math.ceil(partitions / SUM_FAN_IN)
        rekeyed_df = sums_df.withColumn("lane", expr(f"lane DIV {SUM_FAN_IN}"))
        sums_df = rekeyed_df.groupBy("lane", "start").applyInArrow(sum_blocks, schema)
    total = np.zeros(like.size, dtype)
    for _, start, block in sums_df.collect():
        total[start : start + SUM_BLOCK] += np.frombuffer(block, dtype)
    return total.reshape(like.shape)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and n + 1 offsets of a `large_string` or `large_binary` array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a `large_binary` array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert n segment `lengths` to n + 1 cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one list per row."""
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix. Inverse of `matrix_to_list_array`."""
    return np.asarray(pc.list_flatten(rows)).reshape(len(rows), -1)
