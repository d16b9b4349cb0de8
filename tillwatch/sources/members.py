"""Readers for the relational cardholder and credit score tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SCHEMAS = {
    "card_members": "card_id string, member_id bigint, updated_at timestamp",
    "member_scores": "member_id bigint, score double, scored_at timestamp",
}
CONNECTIONS = 16


def read_member_table(
    spark: SparkSession,
    source: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a JDBC URL or a directory of ``<name>.parquet`` exports.

    ``options`` are passed to the JDBC reader, for example to set credentials or override ``numPartitions``.
    """
    schema = StructType.fromDDL(SCHEMAS[name])
    if not source.startswith("jdbc:"):
        return spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
    df = _read_jdbc_partitioned(
        spark, name, {"url": source, "fetchsize": "10000", **(options or {})}
    )
    return df.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def _read_jdbc_partitioned(
    spark: SparkSession, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a JDBC table in parallel, partitioned by ``member_id`` range. Null ids go to the first partition."""
    bounds_query = f"(SELECT MIN(member_id) AS low_id, MAX(member_id) AS high_id FROM {table}) id_bounds"
    min_id, max_id = (
        spark.read.format("jdbc")
        .options(**options, dbtable=bounds_query)
        .load()
        .first()
    )
    partition_options = {
        "partitionColumn": "member_id",
        "lowerBound": min_id or 0,
        "upperBound": max_id or 0,
    }
    reader_options = {"numPartitions": CONNECTIONS, **partition_options, **options}
    return spark.read.format("jdbc").options(**reader_options, dbtable=table).load()
