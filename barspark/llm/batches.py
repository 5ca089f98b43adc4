"""Utilities for processing size-bounded Arrow batches in Python workers and tokenizing text."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barspark.llm.arrays import lengths_to_offsets, run_bounds, slice_by_size

# Maps a partition's input batches to output batches, each given as columns in schema order.
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Tokenized texts. The words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already configures a limit.

    Text batches reach Spark's 64 MB default, and each task holds several copies off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def release_freed_memory() -> None:
    """Release unused memory from the Arrow allocator and the C allocator (used by NumPy) to the OS.

    Workers are reused across tasks and would otherwise retain their peak memory in later stages.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(df: DataFrame, transform: BatchTransform, schema_ddl: str) -> DataFrame:
    """Apply ``transform`` to each partition's batches, with output schema ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in transform(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(result, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        release_freed_memory()

    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def map_texts(
    df: DataFrame, transform: BatchTransform, schema_ddl: str, text_bytes: int = 1 << 20
) -> DataFrame:
    """Like ``map_batches``, but limit each batch's ``text`` column to about ``text_bytes``."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            yield from (batch[chunk] for chunk in slice_by_size(sizes, text_bytes))

    return map_batches(
        df, lambda batches: transform(split_batches(batches)), schema_ddl
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. Input must be sorted by ``key_cols``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = run_bounds(
            *(combined[name].to_numpy() for name in key_cols)
        )[-2]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def strings_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets delimiting each text."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if is_large else np.int32
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)
    bounds = bounds[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def buffer_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = (pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
    return pa.StringArray.from_buffers(len(bounds) - 1, *buffers)


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def split_words(texts: pa.Array, word_byte_mask: np.ndarray) -> Words:
    """Tokenize each text into maximal runs of the bytes selected by ``word_byte_mask``."""
    data, bounds = strings_to_buffer(texts)
    is_word_byte = word_byte_mask.take(data)
    continues_word = np.concatenate(
        ([False], is_word_byte[:-1] & is_word_byte[1:], [False])
    )[: len(data) + 1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    values = buffer_to_strings(
        data[is_word_byte], lengths_to_offsets(ends - starts + 1)
    )
    return Words(values, np.searchsorted(starts, bounds))


def build_struct_list_array(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an ``array<struct>`` column from list offsets and flattened field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)
