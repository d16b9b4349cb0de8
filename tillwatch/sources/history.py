"""Parse the history export: one transaction per line, seven comma-separated fields, no quoting."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, get, lit, nullif, size, split, when

from tillwatch.functions.parsing import evaluate_once
from tillwatch.sources.lines import with_file_split
from tillwatch.sources.messages import FIELDS, with_typed_fields

HISTORY_FIELDS = (*FIELDS, "status")

# Line types, stored in the ``kind`` column.
HEADER = "header"
SHORT = "short"
DATA = "data"


def read_history_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a history file, or a directory of part files, into ``raw_line``."""
    return with_file_split(spark.read.text(path, lineSep="\n")).withColumnRenamed(
        "value", "raw_line"
    )


def split_history(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and its ``HISTORY_FIELDS`` as strings. Fields after the seventh are ignored.

    Exports are often concatenated from several files, so a header may appear on any line.
    """
    fields = split(
        btrim("raw_line", lit(string.whitespace)), ",", len(HISTORY_FIELDS) + 1
    )
    split_lines = lines.withColumn("_fields", evaluate_once(fields))
    kind = (
        when(get("_fields", 0) == HISTORY_FIELDS[0], HEADER)
        .when(size("_fields") < len(HISTORY_FIELDS), SHORT)
        .otherwise(DATA)
    )
    string_cols = {
        name: get("_fields", index) for index, name in enumerate(HISTORY_FIELDS)
    }
    return split_lines.withColumns({"kind": kind, **string_cols}).drop("_fields")


def with_typed_history(split_lines: DataFrame) -> DataFrame:
    """Parse the output of ``split_history`` into typed columns. Unparseable values become null; no rows are dropped."""
    string_cols = {name: nullif(col(name), lit("")) for name in ("card_id", "status")}
    return with_typed_fields(split_lines.drop("kind", "raw_line")).withColumns(
        string_cols
    )
