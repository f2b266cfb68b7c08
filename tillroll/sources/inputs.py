"""Resolve and read the five input tables of one region.

A region is a folder (or any Hadoop-compatible URI) holding one Parquet
dataset per table. The two shared tables, the banner dimension and the tags,
may live elsewhere; pass their folder as ``shared``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas


@dataclass(frozen=True)
class Inputs:
    """The tables the reconciliation reads."""

    lines: DataFrame
    receipt_banners: DataFrame
    receipt_stores: DataFrame
    banners: DataFrame
    tags: DataFrame


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_inputs(spark: SparkSession, region: str, shared: str | None = None) -> Inputs:
    """Read a region's lines and receipt headers, and the shared dimensions."""
    shared = shared or region
    return Inputs(
        lines=read_table(spark, region, schemas.LINES),
        receipt_banners=read_table(spark, region, schemas.RECEIPT_BANNERS),
        receipt_stores=read_table(spark, region, schemas.RECEIPT_STORES),
        banners=read_table(spark, shared, schemas.BANNERS),
        tags=read_table(spark, shared, schemas.TAGS),
    )
