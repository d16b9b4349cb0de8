"""Filter captured URLs against the blocklists and allowlists that were active at fetch time.

Each list is a change log with columns ``list_name``, ``pattern``, ``action`` (``block``, ``allow`` or ``remove``) and
``listed_at``. A pattern is a domain with an optional path prefix, and also matches subdomains and subpaths. Matching
ignores the scheme, user, port, query, fragment and host case.

Only DataFrame operations are used. Each URL is expanded into a few candidate patterns, so matching is an equi-join in
which Spark can split skewed hosts. Each pattern's history is bucketed into time periods, so a capture is only compared
with intervals near its fetch time, regardless of how often the pattern was listed and removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from tillwatch.llm.arrays import bind
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slices import Slices
from tillwatch.workspace import materialize

# Ordered from least to most restrictive.
ACTIONS = ["remove", "allow", "block"]
INTERVALS_PER_PERIOD = 8
# Optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+(\[[^\]]*+\]|[^/?#:\s]*+)(?::[^/?#]*+)?([^?#\s]*+)"
_UNBOUNDED_MICROS = 2**62
_HISTORY_KEYS = ["list_name", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each list blocked or allowed each pattern.

    An entry is valid until its list records a different action for the pattern; a null bound means unbounded. Undated
    entries have no lower bound. Timestamp ties go to the most restrictive action, and duplicates have no effect.
    Entries without a host or a known action are ignored, and a null ``list_name`` is treated as a separate list.
    """
    action_rank = array_position(lit(ACTIONS), lower("action")).cast("int")
    listed_micros = coalesce(_micros("listed_at"), lit(-_UNBOUNDED_MICROS))
    labels, segments = _parts(col("pattern"))
    events = (
        entries.filter((action_rank > 0) & (size(labels) > 0))
        .groupBy(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            listed_micros.alias("since"),
        )
        .agg(element_at(lit(ACTIONS), F.max(action_rank)).alias("action"))
    )
    events = _with_lag(
        materialize(events, "list-entries"), "since", "action", "earlier_action"
    )
    changes = events.filter(
        ~col("action").eqNullSafe(col("earlier_action"))
    ).withColumn("age", -col("since"))
    intervals = _with_lag(changes, "age", "since", "until").filter(
        col("action") != "remove"
    )
    return intervals.select(
        *_HISTORY_KEYS,
        "action",
        when(col("since") > -_UNBOUNDED_MICROS, timestamp_micros("since")).alias(
            "valid_from"
        ),
        timestamp_micros("until").alias("valid_to"),
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, ``active_entries`` and the winning entry to captures with ``url`` and ``fetched_at`` columns.

    The active entry with the longest domain, then the longest path, wins. Ties go to ``block``, then to the list name
    that sorts last. Captures without a timestamp are matched against open-ended entries. A null or hostless URL matches
    nothing, and lookups per URL are bounded by the longest pattern. Duplicate rows are preserved, other columns pass
    through unless an added column has the same name, and empty input produces empty output.
    """
    intervals = materialize(build_validity_intervals(entries), "list-intervals")
    fetched_micros = coalesce(_micros("fetched_at"), lit(_UNBOUNDED_MICROS - 1))
    keyed_captures = captures.select(
        struct("url", fetched_micros.alias("at")).alias("capture"),
        struct("*").alias("row"),
    )
    label_count, segment_count = (size(part) for part in _parts(col("pattern")))
    max_labels, max_segments = intervals.agg(
        F.max(label_count), F.max(segment_count)
    ).first()
    candidate_patterns = _covering_patterns(
        col("capture.url"), max_labels or 0, max_segments or 0
    )
    candidates = (
        keyed_captures.select("capture")
        .distinct()
        .withColumn("pattern", explode(candidate_patterns))
    )
    precedence = struct(
        label_count,
        segment_count,
        col("action") == "block",
        "list_name",
        "pattern",
        "action",
        "valid_from",
    )
    best_matches = (
        _join_active_intervals(candidates, intervals)
        .groupBy("capture")
        .agg(count("*").alias("n"), F.max(precedence).alias("top"))
    )
    added_columns = {
        "blocked": col("top.action").eqNullSafe("block"),
        "active_entries": coalesce("n", lit(0)),
        "list_name": col("top.list_name"),
        "pattern": col("top.pattern"),
        "listed_since": col("top.valid_from"),
    }
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in added_columns
    )
    joined = lookup_join(
        keyed_captures, materialize(best_matches, "url-verdicts"), "capture"
    )
    return joined.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in added_columns.items()),
    )


def _join_active_intervals(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to all intervals of its pattern that contain its fetch time."""
    start = _micros("valid_from")
    end = _micros("valid_to")
    period_count = ceil(count("*") / INTERVALS_PER_PERIOD)
    period_width = (F.max(start) - F.min(start) + 1) / period_count
    aggregations = (
        period_count.alias("periods"),
        F.min(start).alias("origin"),
        period_width.alias("step"),
    )
    period_specs = materialize(
        intervals.groupBy("pattern").agg(*aggregations), "list-calendars"
    )

    def to_period_index(micros: Column) -> Column:
        index = (micros.cast("double") - col("origin")) / col("step")
        return floor(least(greatest(index, lit(0)), col("periods") - 1))

    start = coalesce(start, lit(-_UNBOUNDED_MICROS))
    end = coalesce(end, lit(_UNBOUNDED_MICROS))
    fetched_micros = col("capture.at")
    intervals_by_period = lookup_join(intervals, period_specs, "pattern").select(
        *intervals.columns,
        explode(sequence(to_period_index(start), to_period_index(end))).alias("period"),
    )
    candidates_by_period = lookup_join(
        candidates, period_specs, "pattern", "inner"
    ).select("capture", "pattern", to_period_index(fetched_micros).alias("period"))
    joined = lookup_join(
        candidates_by_period,
        materialize(intervals_by_period, "list-periods"),
        ["pattern", "period"],
        "inner",
    )
    return joined.filter((start <= fetched_micros) & (fetched_micros < end))


def _with_lag(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous ``value_col`` per list and pattern as ``output_col``. Very long histories are sliced."""
    slices = Slices.plan(df, _HISTORY_KEYS, [order_col])
    previous = lag(value_col).over(slices.window)
    return slices.look_back(
        df, [(lit(True), 1)], lambda sliced: sliced.withColumn(output_col, previous)
    )


def _micros(column: str) -> Column:
    return unix_micros(col(column).cast("timestamp"))


def _parts(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _covering_patterns(url: Column, max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to ``max_labels`` and ``max_segments`` long."""

    def build_combinations(parts: Column) -> Column:
        labels = parts["labels"]
        segments = parts["segments"]
        suffix_lengths = sequence(lit(0), least(size(labels), lit(max_labels)))
        path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))

        def build_suffix_patterns(length: Column) -> Column:
            domain = F.slice(labels, -length, length)
            return transform(
                path_depths,
                lambda depth: _build_pattern(domain, F.slice(segments, 1, depth)),
            )

        return flatten(
            transform(array_remove(suffix_lengths, 0), build_suffix_patterns)
        )

    host_labels, path_segments = _parts(coalesce(url, lit("")))
    return bind(
        struct(host_labels.alias("labels"), path_segments.alias("segments")),
        build_combinations,
    )
