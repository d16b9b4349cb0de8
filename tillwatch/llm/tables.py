"""Readers for the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.joins import estimate_size_bytes
from tillwatch.sources.dataset import ROW_GROUP_BYTES

# Below this size, task startup overhead outweighs the gain from parallelism.
MIN_REPARTITION_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is a single file too small to give each core a split."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        MIN_REPARTITION_BYTES < estimate_size_bytes(docs) < ROW_GROUP_BYTES
        and len(docs.inputFiles()) == 1
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs
