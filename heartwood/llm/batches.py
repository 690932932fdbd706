"""Run vectorized code over texts in chunks bounded by byte size rather than row count."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heartwood.functions.columns import make_unique_name
from heartwood.llm.arrays import lengths_to_offsets, find_runs

# Working memory is a few dozen times this size. Texts are never split, so a longer text produces an oversized chunk.
CHUNK_BYTES = 4 * 1024**2


def release_memory() -> None:
    """Release freed memory to the OS. The Arrow and C allocators otherwise retain it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices with at most about ``CHUNK_BYTES`` in their first column.

    Spark reuses workers and keeps idle ones, so memory is released before the first slice and after the last. Otherwise
    an executor would retain the peak memory of all earlier steps at once.
    """
    release_memory()
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch.column(0)).fill_null(0).to_numpy() + 1
        )
        n_chunks = -(-offsets[-1] // CHUNK_BYTES)
        for start, length in zip(
            *find_runs(offsets[:-1] * n_chunks // max(offsets[-1], 1))
        ):
            yield batch.slice(start, length)
    release_memory()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing any with the same name. It is evaluated once per row."""
    tmp_col = make_unique_name("_fields", rows.columns)
    df = rows.select("*", explode(array(struct)).alias(tmp_col))
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_chunk_results(
    rows: DataFrame,
    func: Callable[..., Sequence[pa.Array | np.ndarray | list]],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Apply ``func`` to the inputs one chunk at a time, and add its results as the columns of ``schema``.

    The first input must be the text. Non-input columns never leave the JVM, so their names and types don't matter.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.record_batch(
                list(func(*chunk.columns)), schema=arrow_schema
            ).to_struct_array()

    input_struct = F.struct(
        *(value.alias(f"input_{index}") for index, value in enumerate(inputs))
    )
    return with_struct_fields(
        rows, arrow_udf(process_batches, return_type)(input_struct)
    )
