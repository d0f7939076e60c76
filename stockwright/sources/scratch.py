"""Materialize intermediate results in the cluster's shared checkpoint folder so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.session import is_local
from stockwright.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty, session-scoped folder under the checkpoint folder and return its path.

    The checkpoint folder must be configured on a cluster. Local sessions fall back to the SQL warehouse directory.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return HadoopFolder(
        spark, root or spark.conf.get("spark.sql.warehouse.dir")
    ).new_session_folder(prefix)


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: tuple[str, ...] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to a temporary Parquet table and read it back.

    This truncates the lineage of results that several steps reuse. Each reader benefits from column
    pruning, and Spark plans downstream joins using the table's actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, prefix)}/rows"
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, id_column: str) -> DataFrame:
    """Add `id_column`, a surrogate key that identifies each row even if its natural key is duplicated or null.

    The result is materialized so that every reader sees the same IDs.
    """
    return materialize(
        df.withColumn(id_column, F.monotonically_increasing_id()), "numbered"
    )
