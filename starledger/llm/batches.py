"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starledger
from starledger.sources.files import qualify_path, write_bytes
from starledger.sources.scratch import create_scratch_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_SLICE_SIZE = 2**19
_ARCHIVE = "starledger-tasks.zip"

BatchColumns = Iterable[pa.Array | np.ndarray | list]


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so that tasks can import it."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(starledger.__file__).parent
    if (
        not package_dir.is_dir()
    ):  # Imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                str(module_path.relative_to(package_dir.parent)),
                module_path.read_bytes(),
            )
    path = qualify_path(spark, f"{create_scratch_folder(spark, 'library')}/{_ARCHIVE}")
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def configure_arrow_tasks(spark: SparkSession) -> None:
    """Ship the library and set a small Arrow batch size unless one is already configured.

    Each task holds several copies of its batch off-heap. The setting is left on the session
    because DataFrames are evaluated lazily.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[BatchColumns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each batch. It may yield any number of output batches, each as columns matching ``schema``."""
    configure_arrow_tasks(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch.rename_columns(column_names)):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Release unused memory, since the Python worker is reused by later tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    # Use positional column names, because mapInArrow does not support duplicate or dotted names.
    return df.toDF(*map(str, range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], BatchColumns], schema: str
) -> DataFrame:
    """Apply ``func`` to small slices of each batch, sized by the ``text`` column."""
    return map_batches(df, lambda batch: map(func, slice_batch(batch)), schema)


def with_batch_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    drop: Sequence[str] = (),
    sized_by: str = "text",
    slice_size: int = _SLICE_SIZE,
) -> DataFrame:
    """Append the columns that ``func`` computes for each batch slice, replacing any with the same names."""
    added_schema = StructType.fromDDL(schema)
    retained_schema = df.drop(*added_schema.names, *drop).schema

    def append_columns(batch: pa.RecordBatch) -> Iterator[BatchColumns]:
        for chunk in slice_batch(batch, sized_by, slice_size):
            yield *(
                column
                for name, column in zip(chunk.schema.names, chunk.columns)
                if name in retained_schema.names
            ), *func(chunk)

    return map_batches(
        df, append_columns, StructType([*retained_schema, *added_schema])
    )


def slice_batch(
    batch: pa.RecordBatch, sized_by: str = "text", limit: int = _SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield row slices whose ``sized_by`` column holds at most ``limit`` bytes or elements, plus one row."""
    column = batch[sized_by]
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    slice_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    bounds = [*run_starts(slice_ids), len(slice_ids)]
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of :func:`utf8_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
