"""Intermediate tables in the cluster's shared folder.

``spark.checkpoint.dir`` names a folder that every executor can read. Tables
that several later steps read, and loops that would otherwise grow their plan
without end, are written there once and read back, so that they survive the
loss of an executor. A local session that names no such folder gets one inside its
own warehouse folder; on a cluster, where that may be local to each machine, it is an error.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables; set in a local session's warehouse where unset."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    folder = spark.conf.get(CONF, None)
    if not folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(f"set {CONF} to a folder that all executors share")
    sc.setCheckpointDir(folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc._jsc.sc().getCheckpointDir().get()


def staged_by(
    df: DataFrame,
    name: str,
    keys: list[str],
    order: list[str] | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda dealt: dealt,
) -> DataFrame:
    """:func:`staged`, dealt out by ``keys`` once and for all: joins, windows and sums on them need no further shuffle.

    There is one sorted file for each shuffle partition. ``prepare`` may work on the
    rows once they are dealt out. The catalog knows the table only while it is opened,
    as only the catalog tells Spark how files are dealt out.
    """
    spark = df.sparkSession
    parts, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
    writer = prepare(df.repartition(parts, *keys)).write.bucketBy(parts, *keys).sortBy(*keys, *(order or []))
    writer.option("compression", "zstd").option("path", fresh_folder(spark, name)).saveAsTable(table)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet to a fresh shared folder and read it back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
