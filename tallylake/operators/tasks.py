"""Run small Python helpers inside Spark tasks, transferring rows as Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of rows converted to Python objects at a time, and the approximate batch size in bytes.
ROWS_PER_STEP = 1024
BYTES_PER_BATCH = 8 << 20


def vectorized_column(
    func_factory: Callable[[], Callable], result_type: str, column: Column
) -> Column:
    """Apply an Arrow array function, built once per task by ``func_factory``, to each batch."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            slice_size = len(batch) // (batch.nbytes // BYTES_PER_BATCH + 1) + 1
            for offset in range(0, len(batch), slice_size):
                yield func(batch.slice(offset, slice_size))
            _release_memory()

    return arrow_udf(evaluate, DataType.fromDDL(result_type))(column)


def computed_column(
    func_factory: Callable[[], Callable], result_type: str, *inputs: Column
) -> Column:
    """Apply a row-wise function, built once per task by ``func_factory``, to ``inputs``."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def build_batch_func() -> Callable[[pa.Array], pa.Array]:
        func = func_factory()
        return lambda batch: pa.array(
            [func(*row) for row in _iter_rows(batch.flatten())], arrow_type
        )

    arguments = struct(*(value.alias(f"_{n}") for n, value in enumerate(inputs)))
    return vectorized_column(build_batch_func, result_type, arguments)


def streamed(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``transform``, which takes and yields rows as tuples, to each partition."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    binary_indices = [
        n for n, field in enumerate(arrow_schema) if pa.types.is_binary(field.type)
    ]

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in transform(
            row for batch in batches for row in _iter_rows(batch.columns)
        ):
            buffer.append(row)
            for n in binary_indices:
                buffer_bytes += len(row[n] or b"")
            if buffer_bytes >= BYTES_PER_BATCH or len(buffer) >= 8 * ROWS_PER_STEP:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)
        _release_memory()

    return df.mapInArrow(evaluate, spark_schema)


def transform_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's rows, without the ``keys`` columns, through ``transform(key, rows)``.

    Unlike ``applyInArrow``, this has minimal per-group overhead and never holds a group in memory.
    """
    num_keys = len(keys)

    def transform_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, lambda row: row[:num_keys]):
            yield from transform(key, (row[num_keys:] for row in group))

    keys_first_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return streamed(
        keys_first_df.repartition(*keys).sortWithinPartitions(*keys, *order),
        transform_partition,
        schema,
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for offset in range(0, len(columns[0]), ROWS_PER_STEP):
        yield from zip(
            *(
                _column_to_list(column.slice(offset, ROWS_PER_STEP))
                for column in columns
            )
        )


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy where that is faster and lossless."""
    arrow_type = column.type
    if pa.types.is_binary(arrow_type) or (
        pa.types.is_integer(arrow_type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
