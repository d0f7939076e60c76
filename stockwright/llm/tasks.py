"""Run Python code on executors, and pass data to Python workers and the driver in size-bounded chunks."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockwright.sources.files import HadoopFolder
from stockwright.sources.scratch import create_scratch_folder

MAX_CHUNK_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_SOURCE_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_upload_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so that it only needs to be installed on the driver.

    Also caps Arrow batches at a few megabytes unless the session sets its own limit. Spark's default of
    10,000 documents per batch, copied on both sides of the worker socket, uses more memory than any operator.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * MAX_CHUNK_BYTES)
    sc = spark.sparkContext
    with _upload_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_SOURCE_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = HadoopFolder(spark, create_scratch_folder(spark, "package"))
        folder.publish_bytes(_SOURCE_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_SOURCE_ARCHIVE_NAME}")


def sanitize_text(column: str) -> Column:
    """Cast the column to valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of `texts`, each at most `MAX_CHUNK_BYTES` excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique(
        (np.cumsum(sizes) - sizes) // MAX_CHUNK_BYTES, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks based on the byte size of their `text` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of the sanitized text in `column`, returning a `return_type` column."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(column))


def collect_in_blocks(
    df: DataFrame, weight: Column, max_weight: int
) -> Iterator[list[Row]]:
    """Collect `df` to the driver, ordered by its first column, in blocks small enough to broadcast.

    The total `weight` of a block is at most `max_weight`, unless the block is a single row.
    """
    weighted_df = df.withColumn("weight", weight)
    total_weight = weighted_df.agg(F.sum("weight")).first()[0] or 0
    sorted_df = weighted_df.repartitionByRange(
        total_weight // max_weight + 1, df.columns[0]
    ).sortWithinPartitions(*df.columns)
    block, block_weight = [], 0
    for row in sorted_df.toLocalIterator():
        if block and block_weight + row.weight > max_weight:
            yield block
            block, block_weight = [], 0
        block.append(row)
        block_weight += row.weight
    if block:
        yield block
