"""Run NumPy and Arrow code in Spark tasks on size-bounded slices of text, regardless of partition size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.scratch import new_scratch_path
from reelworks.sources import files

SLICE_BYTES = 2 * 2**20
BATCH_BYTES = 8 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARCHIVE_NAME = "reelworks-tasks.zip"

Batches = Iterator[pa.RecordBatch]


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and set a byte limit on Arrow batches if the session has none.

    The default of 10,000 rows per batch suits numeric data but can exhaust worker memory with long texts.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if any(path.endswith(ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'code')}/{ARCHIVE_NAME}"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping other columns to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_cols,
    )


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return consecutive row ranges of at most ``SLICE_BYTES``, not counting their last row. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return list(zip(starts, [*starts[1:], len(texts)]))


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing each batch by the byte size of the non-null ``column``."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(
            batch[start:end]
            for batch in batches
            for start, end in slice_bounds(batch[column])
        )

    prepare(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of the non-null ``texts``, returning a column of ``return_type``."""

    def run(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[start:end]) for start, end in slice_bounds(batch)]
        )

    prepare(spark)
    return F.arrow_udf(run, return_type)(texts)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop-style URI to a PyArrow file system and path, for use inside a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
