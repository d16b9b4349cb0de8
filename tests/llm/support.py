"""Small test corpora and naive reference implementations for validating the operators. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names the operators use internally, plus some that need special handling in any query.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "node",
    "count",
    "first",
    "bucket",
    "draw",
    "size",
    "start",
    "spans",
    "identity",
    "a.b",
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, words: int) -> str:
    """Generate a text of random words. Texts with different seeds share no shingles."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split())
    )


def reference_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def reference_shingles(text: str | None, shingle_size: int) -> list[str]:
    words = reference_words(text)
    return [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    ]


def jaccard(a: Iterable, b: Iterable) -> float:
    a, b = set(a), set(b)
    return len(a & b) / len(a | b)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with each text's index as its ``doc_id``. Row order is unspecified."""
    return create_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3, "doc_id")


def with_clashing_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(
        "*", *(lit(f"own {name}").alias(name) for name in (*CONFLICTING_COLUMNS, *more))
    )


def kept_own_columns(row: dict) -> bool:
    return all(row[name] == f"own {name}" for name in CONFLICTING_COLUMNS)


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", physical_plan(rows)))
