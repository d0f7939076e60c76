"""Read source tables from a folder of Parquet tables, a catalog or a mapping of DataFrames."""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.sources.files import HadoopFolder
from stockwright.sources.schemas import (
    SCHEMAS,
    SchemaError,
    check_schemas,
    find_column_errors,
)


@dataclass(frozen=True)
class Catalog:
    """Tables or views in `database`. `names` overrides the fully qualified table name of individual sources."""

    database: str
    names: Mapping[str, str] = field(default_factory=dict)

    def table_name(self, source: str) -> str:
        return self.names.get(source, f"{self.database}.{source}")


Tables = Mapping[str, DataFrame]
Location = str | os.PathLike | Catalog | Tables


def read_tables(
    spark: SparkSession, location: Location, *names: str
) -> dict[str, DataFrame]:
    """Load the named source tables, validating their schemas before any rows are read.

    A folder location holds one `<name>.parquet` file or directory per source. Extra columns are
    preserved. Numeric columns may have any numeric type, and timestamps without a time zone are treated as UTC.
    Raises SchemaError on a missing column or an incompatible type.
    """
    # Open tables concurrently, since listing files and reading a footer is I/O-bound.
    with ThreadPoolExecutor(len(names)) as pool:
        tables = dict(
            zip(
                names, pool.map(lambda name: _read_source(spark, location, name), names)
            )
        )
    try:
        check_schemas({name: dict(df.dtypes) for name, df in tables.items()})
    except SchemaError as error:
        # Spark infers a folder's schema from its first file, so point to that file in the error.
        invalid_table_files = (
            df.inputFiles()
            for name, df in tables.items()
            if find_column_errors(name, dict(df.dtypes))
        )
        raise SchemaError(
            "; see ".join(
                [str(error), *(min(files) for files in invalid_table_files if files)]
            )
        ) from None
    return {name: _cast_to_schema(df, name) for name, df in tables.items()}


def check_files(spark: SparkSession, location: Location, *names: str) -> None:
    """Raise SchemaError, naming the file, if any file of the named folder-based tables is missing a column.

    Spark reads a missing column as nulls, so this scans for files with an all-null column and then checks
    only their footers. A file with an incompatible type fails the scan with an error that names the file.
    """
    if isinstance(location, (Mapping, Catalog)):
        return

    def find_files_with_null_columns(name: str) -> list[tuple[str, str]]:
        rows_by_file = _read_source(spark, location, name).groupBy(
            F.col("_metadata.file_path").alias("file")
        )
        null_column_files = rows_by_file.agg(
            F.least(*map(F.count, SCHEMAS[name])).alias("values")
        ).filter("values = 0")
        return [(name, unquote(row.file)) for row in null_column_files.collect()]

    def find_file_errors(candidate: tuple[str, str]) -> list[str]:
        name, file_path = candidate
        file_df = spark.read.option(
            "basePath", f"{os.fspath(location)}/{name}.parquet"
        ).parquet(file_path)
        return [
            f"{error} in {file_path}"
            for error in find_column_errors(name, dict(file_df.dtypes))
        ]

    folder = HadoopFolder(spark, location)
    with ThreadPoolExecutor() as pool:
        candidates = chain.from_iterable(
            pool.map(
                find_files_with_null_columns,
                [n for n in names if not folder.is_file(f"{n}.parquet")],
            )
        )
        if errors := sorted(
            chain.from_iterable(pool.map(find_file_errors, candidates))
        ):
            raise SchemaError("; ".join(errors))


def stream_tables(
    spark: SparkSession,
    location: Location,
    *names: str,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Return the named sources as schema-validated streaming DataFrames that pick up new files as they arrive."""
    read_tables(spark, location, *names)
    return {
        name: _cast_to_schema(
            _read_source_stream(spark, location, name, files_per_batch), name
        )
        for name in names
    }


def check_append_only(
    spark: SparkSession,
    location: Location,
    name: str,
    initial_row_count: int,
    rows_read: int,
) -> None:
    """Raise ValueError unless `rows_read` equals the source's initial row count or is explained by later appends.

    A file stream misses files modified in place and treats compacted files as new. Counting reads only footers.
    """
    if rows_read < initial_row_count or (
        rows_read > initial_row_count
        and rows_read > _read_source(spark, location, name).count()
    ):
        raise ValueError(
            f"{name} has {initial_row_count} rows, but {rows_read} have been read from it: files have been changed or "
            "removed, so start again with a new output folder"
        )


def content_checksum(tables: Tables) -> str:
    """Return a checksum of the declared columns of all rows, independent of row order and file layout."""

    def hash_rows(name: str) -> DataFrame:
        # xxhash64 skips nulls, so include null flags to detect a value that shifts to an adjacent column.
        row_hash = F.xxhash64(
            F.lit(name), *SCHEMAS[name], *map(F.isnull, SCHEMAS[name])
        )
        return tables[name].select(row_hash.cast("decimal(20, 0)").alias("hash"))

    return str(
        reduce(DataFrame.union, map(hash_rows, tables)).agg(F.sum("hash")).first()[0]
    )


def _read_source(spark: SparkSession, location: Location, name: str) -> DataFrame:
    if isinstance(location, Mapping):
        return location[name]
    if isinstance(location, Catalog):
        return spark.table(location.table_name(name))
    return spark.read.parquet(f"{os.fspath(location)}/{name}.parquet")


def _read_source_stream(
    spark: SparkSession, location: Location, name: str, files_per_batch: int | None
) -> DataFrame:
    if isinstance(location, Mapping):
        if not location[name].isStreaming:
            raise ValueError(
                f"{name} is followed file by file, so it must be in a folder or catalog, or be a stream"
            )
        return location[name]
    # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if isinstance(location, Catalog):
        return reader.table(location.table_name(name))
    folder = HadoopFolder(spark, location)
    entry = f"{name}.parquet"
    # A file stream accepts a single file only as a glob, but globbing a directory would drop its partition columns.
    pattern = f"{{{entry}}}" if folder.is_file(entry) else entry
    return reader.schema(_read_source(spark, location, name).schema).parquet(
        f"{folder.path}/{pattern}"
    )


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    actual_types = dict(df.dtypes)
    casts = {
        column: _safe_cast(column, actual_types[column], dtype)
        for column, dtype in SCHEMAS[name].items()
        if actual_types[column] != dtype
    }
    return df.withColumns(casts) if casts else df


def _safe_cast(column: str, actual_type: str, expected_type: str) -> Column:
    value = F.col(column)
    if actual_type == "timestamp_ntz":
        return F.concat(value.cast("string"), F.lit("Z")).cast(expected_type)
    if expected_type == "double":
        return value.cast(expected_type)
    int_value = value.try_cast(expected_type)
    error_message = F.concat(
        F.lit(f"{column} must be a whole number of type {expected_type}, but is "),
        value.cast("string"),
    )
    return F.when(int_value.eqNullSafe(value), int_value).otherwise(
        F.raise_error(error_message)
    )
