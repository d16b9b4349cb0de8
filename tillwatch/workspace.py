"""Working directories on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.folders import Folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_MATERIALIZED_PATH_ATTR = "_materialized_at"

Materializer = Callable[[DataFrame, str], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so
    a later join broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    location = generate_unique_path(spark, purpose)
    rows.write.parquet(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    vars(materialized_df)[_MATERIALIZED_PATH_ATTR] = location
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if location := vars(df).pop(_MATERIALIZED_PATH_ATTR, None):
            parent, _, name = location.rpartition("/")
            Folder(df.sparkSession, parent).remove(name)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a ``materialize`` wrapper whose results are deleted when the block exits."""
    tables = []

    def materialize_and_track(rows: DataFrame, purpose: str) -> DataFrame:
        tables.append(materialize(rows, purpose))
        return tables[-1]

    try:
        yield materialize_and_track
    finally:
        release(*tables)
