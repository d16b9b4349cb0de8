"""Line numbers for files that are read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slices import Slices
from tillwatch.workspace import materialize


def with_file_split(df: DataFrame) -> DataFrame:
    """Add each row's input file split as ``_split``. Call this directly on the result of a file reader."""
    return df.select(
        "*", struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")
    )


def with_line_numbers(
    df: DataFrame,
    output_col: str,
    counted: Column | None = None,
    per_file: bool = False,
) -> DataFrame:
    """Add consecutive zero-based line numbers by file name and position, restarting for each file if ``per_file``.

    Rows that do not match ``counted`` get null. Rows may have been filtered or parsed since ``with_file_split``, but
    not shuffled. They are not shuffled here either: a line number is the row's index within its split plus the row
    counts of the preceding splits. The rows are materialized once so that both terms refer to the same splits.
    """
    # The id only increments on rows where it is evaluated.
    read_order = when(
        lit(True) if counted is None else counted, monotonically_increasing_id()
    )
    indexed_df = materialize(df.withColumn("_read_order", read_order), "lines")
    splits = indexed_df.groupBy("_split", col("_split.file_path").alias("_file")).agg(
        F.max("_read_order").alias("_last"), count("_read_order").alias("_through")
    )
    slices = Slices.plan(splits, ["_file"] if per_file else [], ["_split"])
    splits = materialize(slices.running(splits, {"_through": F.sum}), "splits")
    line_number = col("_through") - 1 - (col("_last") - col("_read_order"))
    return lookup_join(indexed_df, splits, "_split").select(
        line_number.alias(output_col), *df.drop("_split").columns
    )
