"""Helpers for running NumPy code in Spark tasks, on row slices small enough to bound memory use."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from claimlake.functions.cells import quoted
from claimlake.llm.arrays import lengths_to_offsets, run_offsets
from claimlake.runtime import files
from claimlake.runtime.scratch import create_scratch_folder

SLICE_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]

# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 128

# Several off-heap copies of a batch are held while it is transferred to Python. Spark's default is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "12m"


def text_of(column: str) -> Column:
    """Return the sanitized text that all operators read: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))
    )


def iter_slices(
    texts: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row ranges with about ``slice_bytes`` bytes of text each. Rows are never split."""
    row_sizes = (
        sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in texts
        )
        + _ROW_BYTES
    )
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(row_sizes)[:-1] // slice_bytes).tolist()
    ):
        yield slice(start, stop)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *texts: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, overwriting existing columns of the same name.

    ``compute`` receives one Arrow array per column in ``texts`` and returns the values of each new
    column. The other columns stay in the JVM, and there is no shuffle.
    """
    output_schema = StructType.fromDDL(schema)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_fields = list(to_arrow_type(output_schema))
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns, slice_bytes):
                results = compute(*(column[row_slice] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        _release_memory()

    _prepare_session(df.sparkSession)
    result_column = files.unique_name("result")
    # Mark the UDF nondeterministic so the optimizer does not duplicate it into a downstream filter on its output.
    compute_udf = F.arrow_udf(evaluate, output_schema).asNondeterministic()
    computed_df = df.withColumn(
        result_column,
        compute_udf(
            F.struct(*(text.alias(f"text_{i}") for i, text in enumerate(texts)))
        ),
    )
    return computed_df.withColumns(
        {name: F.col(result_column)[name] for name in output_schema.names}
    ).drop(result_column)


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Map each partition's Arrow batches to new rows. ``compute`` yields the values of each column in ``schema``."""
    output_schema = StructType.fromDDL(schema)

    def evaluate(batches: Batches) -> Batches:
        arrow_schema = pa.schema(to_arrow_type(output_schema))
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(evaluate, output_schema)


def coalesce_batches(
    batches: Iterable[Sequence[np.ndarray]], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive batches of equal-length columns until they reach ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch[0])
        if row_count >= target_rows:
            combined, buffer, row_count = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield combined
    if row_count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _release_memory() -> None:
    """Release unused Arrow pool memory, since the worker is reused for tasks with different memory needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    _ship_package(spark.sparkContext)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


@lru_cache(maxsize=1)
def _ship_package(context: SparkContext) -> None:
    """Ship this package to the executors once, so that it does not have to be installed on them."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{create_scratch_folder(spark, 'code')}/{files.unique_name(package_dir.name)}.zip"
    files.create_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
