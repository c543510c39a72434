"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hemicycle.sources.files import Location
from hemicycle.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

SLICE_SIZE = 1 << 20
STRIPE_LENGTH = 2048


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields its columns in `schema` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def cast_column(column: np.ndarray | pa.Array | list, field: pa.Field) -> pa.Array:
        is_arrow = isinstance(column, pa.Array)
        return column.cast(field.type) if is_arrow else pa.array(column, field.type)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(cast_column, columns, arrow_schema)), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    column: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `func` to each slice from `slice_batches` and return its columns as a DataFrame."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, column, size)), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_SIZE
) -> Batches:
    """Yield row slices with under `size` bytes or list items in `column`, plus at most one row."""
    for batch in filter(len, batches):
        values = batch[column]
        is_list = pa.types.is_nested(values.type)
        sizes = (pc.list_value_length if is_list else pc.binary_length)(
            values
        ).fill_null(0)
        row_offsets = sizes_to_offsets(sizes.to_numpy())[:-1]
        starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the bytes of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sum_partition_vectors(
    df: DataFrame,
    func: Callable[[Batches], np.ndarray],
    dtype: type,
    min_length: int = 0,
) -> np.ndarray:
    """Sum the vectors `func` returns per partition, trimming trailing zeros beyond `min_length`.

    Vectors are split into stripes and summed on the executors, so the driver collects only one
    vector regardless of the number of partitions.
    """

    def split_into_stripes(batches: Batches) -> Iterator[Columns]:
        vector = func(batches).astype(dtype, copy=False)
        vector = np.pad(vector, (0, -len(vector) % STRIPE_LENGTH))
        bounds = np.arange(0, len(vector) + 1, STRIPE_LENGTH)
        yield bounds[:-1], to_binary_array(vector, bounds)

    def sum_stripes(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, stripe in zip(batch["start"].to_pylist(), batch["stripe"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    stripe.as_buffer(), dtype
                )
        yield list(sums), [stripe.tobytes() for stripe in sums.values()]

    schema = "start long, stripe binary"
    stripes_df = map_batches(df, split_into_stripes, schema).repartition("start")
    sums = b"".join(
        stripe
        for _, stripe in sorted(map_batches(stripes_df, sum_stripes, schema).collect())
    )
    total = np.trim_zeros(np.frombuffer(sums, dtype), "b")
    return np.pad(total, (0, max(min_length - len(total), 0)))


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    target = Location(spark, new_scratch_path(spark, "library") + ".zip")
    stream = target.file_system.create(target.hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(target.absolute())
