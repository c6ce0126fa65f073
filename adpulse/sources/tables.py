"""Parquet tables kept in one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its stored schema.

    Column pruning and filter pushdown reach the scan because the caller's
    later ``select``/``where`` are planned by Catalyst against this relation.
    """
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet file or folder (partition folders become columns)."""
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", partition_by=(),
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet (Snappy by default), optionally partitioned.

    By default the target must not exist: write each version to a new
    folder and switch readers to it, rather than replacing a folder that a
    job may be reading.
    """
    w = df.write.mode(mode).option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
