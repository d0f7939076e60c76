"""Versioned Parquet tables with partition-level overwrites and atomic commits.

Spark writes each change to a new folder under `data/`. A commit file under `commits/` then records the
current folder of every partition, along with the job's progress markers. Data and markers are therefore
committed atomically: after an interruption, a job sees both or neither. Files are never modified in
place, so readers are isolated from writers. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import os
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.sources.files import HadoopFolder

PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec. `label` is the SQL partition expression; set `scattered` if any task may hold all partitions."""

    label: str
    scattered: bool = False


SINGLE_PARTITION = Partitioning("'all'")


def partition_by_value(column: str) -> Partitioning:
    """Partition by the values of a low-cardinality, non-null column."""
    return Partitioning(f"string({column})")


def partition_by_month(date_column: str) -> Partitioning:
    """Partition by month, which suits tables whose updates are concentrated in recent months."""
    return Partitioning(f"coalesce(string(trunc({date_column}, 'month')), 'undated')")


class StoredTable:
    """The table at `path`, as of its latest commit.

    Writers must pass a `partitioning` that matches the existing table's, or ValueError is raised. Readers omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        partitioning: Partitioning | None = None,
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path
        self._partitioning = partitioning
        self._own_writes: dict[int, str] = {}
        commit_files = self._folder.names_in("commits")
        self._commit: dict[str, Any] = {"version": 0, "partitions": {}, "marks": {}}
        if commit_files:
            self._commit = json.loads(
                self._folder.read_text(f"commits/{commit_files[-1]}")
            )
            if partitioning and partitioning.label != self._commit["partitioned_by"]:
                raise ValueError(
                    f"{path} is partitioned by {self._commit['partitioned_by']}"
                )

    @property
    def exists(self) -> bool:
        return self._commit["version"] > 0

    @property
    def marks(self) -> Mapping[str, Any]:
        """The progress markers committed along with the data."""
        return self._commit["marks"]

    @property
    def folders(self) -> dict[str, str]:
        """A mapping from each partition value to its current Parquet folder."""
        return {
            partition: f"{self._folder.path}/{name}"
            for partition, name in self._commit["partitions"].items()
        }

    def superseded_folders(self) -> list[str]:
        """Return the folders of old versions and aborted writes, which a retention job may delete."""
        live_dirs, stale_dirs = set(self._commit["partitions"].values()), []
        for version_dir in self._folder.names_in("data"):
            # Skip later versions, whose writes may still be in progress.
            if int(version_dir.partition("-")[0]) <= self._commit["version"]:
                partition_dirs = {
                    f"data/{version_dir}/{name}"
                    for name in self._folder.names_in(f"data/{version_dir}")
                }
                stale_dirs += (
                    sorted(partition_dirs - live_dirs)
                    if partition_dirs & live_dirs
                    else [f"data/{version_dir}"]
                )
        return [f"{self._folder.path}/{name}" for name in stale_dirs]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored at {self._folder.path}")
        schema = StructType.fromJson(self._commit["schema"])
        folders = [
            path
            for partition, path in self.folders.items()
            if partitions is None or partition in partitions
        ]
        return self._spark.read.schema(schema).parquet(*folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        return {
            partition
            for (partition,) in rows.selectExpr(self._partitioning.label)
            .distinct()
            .collect()
        }

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows` and record `marks` in the same commit."""
        version = self._commit["version"] + 1
        version_dir = f"data/{version:08}-{uuid4().hex}"
        output_df = rows.withColumn(PARTITION_COLUMN, F.expr(self._partitioning.label))
        if self._partitioning.scattered:
            # Rebalancing avoids one file per task per partition and, unlike repartitioning, splits skewed partitions.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.parquet(
            f"{self._folder.path}/{version_dir}", partitionBy=PARTITION_COLUMN
        )
        written_partitions = {
            name.partition("=")[2]: f"{version_dir}/{name}"
            for name in self._folder.names_in(version_dir)
        }

        unchanged_partitions = {}
        if partitions is not None:
            if unexpected_partitions := written_partitions.keys() - set(partitions):
                raise ValueError(
                    f"rows belong to partitions that are not being replaced: {sorted(unexpected_partitions)}"
                )
            unchanged_partitions = {
                partition: name
                for partition, name in self._commit["partitions"].items()
                if partition not in partitions
            }
        commit = {
            "version": version,
            "partitioned_by": self._partitioning.label,
            "partitions": {**unchanged_partitions, **written_partitions},
            "marks": {**self.marks, **(marks or {})},
            "schema": rows.schema.jsonValue(),
        }
        self._folder.publish_text(f"commits/{version:08}.json", json.dumps(commit))
        self._commit = commit
        self._own_writes[version] = version_dir

    def discard_own_leftovers(self) -> None:
        """Delete old versions written by this instance that no current partition references."""
        live_version_dirs = {
            name.rpartition("/")[0] for name in self._commit["partitions"].values()
        }
        for version, version_dir in list(self._own_writes.items()):
            if (
                version_dir not in live_version_dirs
                and version < self._commit["version"]
            ):
                self._folder.remove(f"commits/{version:08}.json")
                self._folder.remove(self._own_writes.pop(version))
