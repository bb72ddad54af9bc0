"""Parquet tables of a collection folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a collection folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` when it has fewer partitions than the cluster has cores.

    A table stored as one large file reads in one task; spreading it keeps the
    per-row text work parallel. Inputs with enough splits are left alone, so
    large scans pay no extra shuffle.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without an RDD view (Spark Connect) keep the input splits
        return df
    if splits >= cores:
        return df
    return df.repartition(cores, key)
