"""From raw documents to training batches: filter, deduplicate, redact, mix and pack.

Each stage is a function of ``(spark, docs, data_dir)`` that consumes the full output of the previous stage. All stages
except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm.packing import BucketPacker
from tillwatch.llm.pii import PiiDetector
from tillwatch.llm.queries import standard_mixture, train_quality_classifier
from tillwatch.llm.simhash import SimHash
from tillwatch.llm.tables import read_documents
from tillwatch.llm.tokens import Tokenizer
from tillwatch.session import build_session
from tillwatch.workspace import materialize, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``data_dir``.

    Accepted rows are returned unchanged. Null text is treated as empty, and duplicate rows get the same prediction.
    If there are no labels, all rows are kept.
    """
    return train_quality_classifier(spark, docs, data_dir).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one unchanged row per SimHash group, choosing the lowest ID. Null and empty texts form one group."""
    return SimHash().deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return (
        PiiDetector().redact(docs).withColumn("n_chars", length("text").cast("bigint"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Row values are unchanged."""
    return standard_mixture(docs).mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens of all rows, including duplicates, into batched ``input_ids``.

    Null or empty texts produce rows with no tokens.
    """
    return BucketPacker().pack(docs, Tokenizer())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the training batches.

    Each stage's output is materialized to the shared directory and read back. Every stage processes long texts without
    truncation, passes through extra columns, and returns an empty DataFrame for empty input.
    """
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage_df = materialize(stage(spark, docs, data_dir), name)
        release(docs)
        docs = stage_df
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the batches")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
