"""Helpers for building small inputs and comparing results. All card numbers and locations are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.operators.slices import HOT_ROWS_SETTING
from tillwatch.sources.dataset import SCHEMAS

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
# Lower the hot key threshold to 24 rows so that small inputs exercise the skew-handling code paths.
SMALL_SLICE_CONF = {HOT_ROWS_SETTING: "24"}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def payload(
    card_id: str | None,
    amount: object,
    postcode: object,
    event_time: datetime,
    member_id: int = 1,
    terminal: int = 7,
) -> str:
    """Build a well-formed JSON payload for a POS terminal message."""
    fields = {
        "card_id": card_id,
        "member_id": member_id,
        "amount": amount,
        "postcode": postcode,
        "pos_id": terminal,
    }
    return json.dumps(
        {**fields, "transaction_dt": event_time.strftime("%d-%m-%Y %H:%M:%S")}
    )


def make_equator_gazetteer(*longitudes: float) -> list[tuple]:
    """Build gazetteer rows along the equator, using each longitude as its postcode. One degree is about 111.19 km."""
    return [
        (line_no, str(lon), "0", str(lon), f"Town {lon}", "A1")
        for line_no, lon in enumerate(longitudes)
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.pop(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = records(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert multiset equality of rows, with a tolerance for floats. Column names and column order must match."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def area_under_roc(scores: Sequence[float], is_positive: Sequence[bool]) -> float:
    """Compute ROC AUC: the probability that a positive scores higher than a negative, counting ties as half."""
    ranks = pa.array(scores).to_pandas().rank()
    positives = sum(is_positive)
    return (
        (ranks[list(is_positive)].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


def _sort_key(row: Mapping) -> str:
    key_values = (
        value for value in row.values() if not _is_excluded_from_sort_key(value)
    )
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in key_values
        ]
    )


def _is_excluded_from_sort_key(value: object) -> bool:
    return value is None or isinstance(value, (float, list))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-6, abs_tol=1e-6)
    return got == wanted
