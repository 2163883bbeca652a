"""Process Arrow arrays within Spark tasks in chunks of a few megabytes, without splitting individual values."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creaseline.llm.text import text_or_empty

CHUNK_BYTES = 2 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to 8 MB unless already configured. Each task holds several off-heap copies of a batch,
    which can exhaust a small executor's memory at Spark's default of 64 MB."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "8m")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each contiguous segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), np.result_type(values, np.int64))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per contiguous segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each contiguous segment of a numeric array into one binary value."""
    offsets = pa.array(lengths_to_offsets(lengths) * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(data)]
    )


def unpack_binary_array(
    values: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null strings or binaries into a flat array and segment lengths. Inverse of `to_binary_array`."""
    itemsize = np.dtype(dtype).itemsize
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, values.offset * 4)
    if (np.diff(offsets) % itemsize).any():
        raise ValueError(f"Every value must have a multiple of {itemsize} bytes")
    return (
        np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // itemsize,
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split a string or binary array into chunks of roughly `chunk_bytes`."""
    return slice_by_size(pc.binary_length(values).to_numpy(), chunk_bytes)


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_chunks(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a non-null string or binary column. Task memory scales with the largest value."""

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch, chunk_bytes):
                yield func(batch[chunk])
            pa.default_memory_pool().release_unused()

    return process_batches(values)
