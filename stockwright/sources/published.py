"""Publish reports as plain Parquet tables, partitioned by run date, that any reader can open.

Each partition is written to a staging folder and then renamed into place, so the table never contains
a partial partition or two versions of the same one. The replaced version is archived under `history`.
"""

from __future__ import annotations

import json
import os
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockwright.sources.files import HadoopFolder

_MANIFEST_FILE = "_published.json"


class PublishedTable:
    """The report table `name` under the `output` folder. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, output: str | os.PathLike, name: str
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, output)
        self._name = name

    def publish(
        self,
        run_date: date,
        df: DataFrame,
        mark: Any = None,
        split_by: tuple[str, ...] = (),
    ) -> None:
        """Overwrite the `run_date` partition with `df`, preserving row order and subpartitioning by `split_by`."""
        version_prefix = f"history/{self._name}/{run_date}-{uuid4().hex}"
        df.write.parquet(
            f"{self._folder.path}/{version_prefix}-draft", partitionBy=list(split_by)
        )
        manifest = {"mark": mark, "schema": df.drop(*split_by).schema.jsonValue()}
        self._folder.publish_text(
            f"{version_prefix}-draft/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        if self._folder.exists(self._partition(run_date)):
            self._folder.rename(self._partition(run_date), f"{version_prefix}-replaced")
        self._folder.rename(f"{version_prefix}-draft", self._partition(run_date))

    def mark(self, run_date: date) -> Any:
        """Return the metadata stored with the `run_date` partition, or None if the partition does not exist."""
        return (
            self._note(run_date)["mark"]
            if self._folder.exists(self._partition(run_date))
            else None
        )

    def read(self, run_date: date) -> DataFrame:
        """Read the `run_date` partition."""
        schema = StructType.fromJson(self._note(run_date)["schema"])
        df = self._spark.read.schema(schema).parquet(
            f"{self._folder.path}/{self._partition(run_date)}"
        )
        return df.select(schema.names)

    def _partition(self, run_date: date) -> str:
        return f"{self._name}/run_date={run_date}"

    def _note(self, run_date: date) -> dict[str, Any]:
        return json.loads(
            self._folder.read_text(f"{self._partition(run_date)}/{_MANIFEST_FILE}")
        )
