"""Parsing, CSV I/O and storage for card profiles: control limit, credit score and last genuine postcode and timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tillwatch.functions.clock import format_utc_timestamp
from tillwatch.functions.parsing import (
    split_csv_fields,
    parse_double,
    is_blank,
    parse_profile_time,
    unquote,
    parse_integer,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.lines import with_line_numbers, with_file_split
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.workspace import materialize

# Required header columns of a profile file, in any order.
FILE_COLUMNS = ("card_id", "transaction_dt", "score", "postcode", "UCL")

PROFILE_FIELDS = ("ucl", "score", "bad_profile", "last_postcode", "last_ts")
# Track which field invalidated a profile, so that updating that field can clear ``bad_profile``.
ERROR_FLAG_COLUMNS = {"ucl": "bad_ucl", "score": "bad_score"}
# Lineage columns identifying a profile's source line. Lines landed with their own ids need no ``source_file``.
LOAD_ORDER = ("loaded_at", "source_file", "line_id")
VERSION_SCHEMA = (
    "card_id string, ucl double, score double, bad_profile boolean, last_postcode int, last_ts timestamp, "
    "loaded_at timestamp, line_id bigint, source_file string, bad_ucl boolean, bad_score boolean"
)
# ``last_msg_id`` is the streamed message that last updated the postcode and timestamp.
PROFILE_SCHEMA = f"{VERSION_SCHEMA}, last_msg_id bigint"


def profile_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the profile table, with one row per card."""
    return KeyedTable(spark, location, PROFILE_SCHEMA, ["card_id"])


def pending_load_table(spark: SparkSession, location: str) -> Table:
    """Return the staging table of accepted profile rows that a running stream has yet to apply."""
    return Table(spark, location, VERSION_SCHEMA)


def with_null_lineage(profiles: DataFrame) -> DataFrame:
    """Add missing ``PROFILE_SCHEMA`` columns as nulls, for profiles that have no source line or message."""
    missing_fields = (
        field
        for field in StructType.fromDDL(PROFILE_SCHEMA)
        if field.name not in profiles.columns
    )
    return profiles.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def with_updated_field(
    profiles: DataFrame, updates: DataFrame, field_name: str
) -> DataFrame:
    """Apply non-null ``updates`` to ``ucl`` or ``score``. An updated profile stays invalid only if the other field is."""
    joined = profiles.join(
        updates.select("card_id", col(field_name).alias("_new")), "card_id", "left"
    )
    # If the error flags were not recorded, treat every null field of an invalid profile as a possible cause.
    flags = {
        flag: coalesce(flag, col("bad_profile") & col(name).isNull())
        for name, flag in ERROR_FLAG_COLUMNS.items()
    }
    flags[ERROR_FLAG_COLUMNS[field_name]] &= col("_new").isNull()
    updated_cols = {
        field_name: coalesce("_new", field_name),
        "bad_profile": greatest(*flags.values()),
        **flags,
    }
    return joined.withColumns(updated_cols).drop("_new")


def parse_profile_fields() -> list[Column]:
    """Parse ``PROFILE_FIELDS`` from the string columns ``ucl``, ``score``, ``postcode`` and ``transaction_dt``.

    A blank limit or score only disables its rule. An unparseable one sets ``bad_profile``, because a verdict
    based on it could not be trusted.
    """
    return [
        parse_double(col("ucl")).alias("ucl"),
        parse_double(col("score")).alias("score"),
        (_is_unparseable("ucl") | _is_unparseable("score")).alias("bad_profile"),
        parse_integer(col("postcode"), "int").alias("last_postcode"),
        parse_profile_time(col("transaction_dt")).alias("last_ts"),
    ]


def field_error_flags() -> list[Column]:
    """Compute ``ERROR_FLAG_COLUMNS`` from the string columns ``ucl`` and ``score``."""
    return [
        _is_unparseable(field_name).alias(flag)
        for field_name, flag in ERROR_FLAG_COLUMNS.items()
    ]


def _is_unparseable(field_name: str) -> Column:
    return parse_double(col(field_name)).isNull() & ~is_blank(col(field_name))


def read_profile_lines(
    spark: SparkSession, path: str, loaded_at: datetime
) -> DataFrame:
    """Read the raw lines of the profile files at ``path`` as a single load, effective at ``loaded_at``.

    Lines are ordered by file name, then position in the file, so it does not matter which files are loaded together.
    """
    raw_df = with_file_split(spark.read.text(path)).withColumn(
        "file_name", col("_split.file_path")
    )
    lines = with_line_numbers(raw_df, "line_id", per_file=True).withColumnRenamed(
        "value", "raw_line"
    )
    return lines.withColumns(
        {"loaded_at": lit(loaded_at), "source_file": col("file_name")}
    )


def validate_profile_lines(lines: DataFrame) -> DataFrame:
    """Parse ``card_id`` and ``PROFILE_FIELDS`` using each file's own header, and set ``problem`` on invalid lines.

    Spark's CSV reader applies one column order to all files, so the headers are joined in instead.
    """
    if "source_file" not in lines.columns:
        lines = lines.withColumn("source_file", lit(None).cast("string"))
    header_names = transform(split_csv_fields(col("header")), unquote)
    headers = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        min_by("raw_line", "line_id").alias("header"),
    )
    layouts = headers.select(
        "file_name",
        "header_id",
        size(header_names).alias("width"),
        transform(
            lit(list(FILE_COLUMNS)),
            lambda name: array_position(header_names, name).cast("int"),
        ).alias("places"),
    )
    # A file missing a required column is rejected in full, including its header line.
    is_missing_column = array_contains("places", 0)
    is_header = col("line_id") == col("header_id")
    data_lines = lookup_join(
        lines, materialize(layouts, "layouts"), "file_name"
    ).filter(is_missing_column | ~is_header)
    raw_cols = {
        name.lower(): unquote(get("fields", col("places")[i] - 1))
        for i, name in enumerate(FILE_COLUMNS)
    }
    # Strip the trailing ".0" from card ids that were exported through floating-point columns.
    card_id = regexp_replace(trim(coalesce("card_id", lit(""))), r"\.0\z", "")
    rejection_reason = (
        when(is_missing_column, "missing_column")
        .when(size("fields") > col("width"), "too_many_fields")
        .when(col("card_id") == "", "no_card_id")
    )
    validated_df = (
        data_lines.withColumn("fields", split_csv_fields(col("raw_line")))
        .withColumns(raw_cols)
        .withColumn("card_id", card_id)
        .withColumn("problem", rejection_reason)
        .withColumn("raw_line", when(col("problem").isNotNull(), col("raw_line")))
        .select(
            *lines.columns,
            "problem",
            "card_id",
            *parse_profile_fields(),
            *field_error_flags(),
        )
    )
    return materialize(validated_df, "profile-lines")


def get_accepted_profiles(validated_df: DataFrame) -> DataFrame:
    """Return the typed profile rows accepted by ``validate_profile_lines``, without deduplicating cards."""
    return validated_df.filter(col("problem").isNull()).select(
        "card_id", *LOAD_ORDER, *PROFILE_FIELDS, *ERROR_FLAG_COLUMNS.values()
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``validate_profile_lines``, with the rejection reason."""
    rejected = validated_df.filter(col("problem").isNotNull())
    return rejected.select("file_name", "line_id", "loaded_at", "problem", "raw_line")


def write_profile_files(profiles: DataFrame, path: str) -> None:
    """Write profiles to a new folder as CSV files readable by ``read_profile_lines``."""
    iso_timestamp = concat(
        translate(format_utc_timestamp("last_ts"), " ", "T"), lit(".000Z")
    )
    export_df = profiles.select(
        "card_id", iso_timestamp, "score", "last_postcode", "ucl"
    ).toDF(*FILE_COLUMNS)
    export_df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
