"""Queries that apply the operators, with their production parameters, to the text tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tillwatch.llm.chat import ChatPerspectiveFormatter
from tillwatch.llm.embeddings import HyperplaneSearch
from tillwatch.llm.mixing import Mixture, cyclic_weights
from tillwatch.llm.packing import BucketPacker
from tillwatch.llm.passages import PassageSearch
from tillwatch.llm.pii import (
    CONTEXTUAL_RECOGNIZERS,
    DISTINCTIVE_RECOGNIZERS,
    PiiDetector,
    Recognizer,
)
from tillwatch.llm.quality import QualityClassifier
from tillwatch.llm.simhash import SimHash
from tillwatch.llm.tables import read_documents, read_table
from tillwatch.llm.tokens import Tokenizer

SOURCE_WEIGHTS = (1, 2, 3)


def is_held_out() -> Column:
    """Flag the third of the documents held out from training to evaluate the classifier's accuracy."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier, excluding the held-out labels."""
    return QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def standard_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with the corpus's word count, source weights 1, 2, 3, 1, ... by name, and at most three epochs."""
    return Mixture(cyclic_weights(docs, SOURCE_WEIGHTS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return SimHash().groups(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and held-out flag."""
    docs = read_documents(spark, data_dir)
    score = train_quality_classifier(spark, docs, data_dir).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    return HyperplaneSearch().groups(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document, along with its source's target."""
    docs = read_documents(spark, data_dir)
    return standard_mixture(docs).allot(docs)


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the tokenized documents into sequences and assign each a length bucket, batch and slot."""
    return BucketPacker().plan(
        read_documents(spark, data_dir), Tokenizer().count("text")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with the loss mask."""
    return ChatPerspectiveFormatter().render(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the distinctive kinds, and a list of all spans."""
    return (
        PiiDetector()
        .annotate(read_documents(spark, data_dir))
        .select(
            "doc_id",
            *(
                size(_filter_spans(recognizer))
                .cast("bigint")
                .alias(f"n_{recognizer.kind}")
                for recognizer in DISTINCTIVE_RECOGNIZERS
            ),
            sha2(_format_spans(DISTINCTIVE_RECOGNIZERS), 256).alias("base_sha256"),
            _format_spans(DISTINCTIVE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS).alias(
                "spans"
            ),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and report what was removed."""
    return PassageSearch().remove(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _filter_spans(recognizer: Recognizer) -> Column:
    return F.filter("pii_spans", lambda span: span["kind"] == recognizer.kind)


def _format_spans(recognizers: tuple[Recognizer, ...]) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by recognizer and then start."""
    spans = concat(*map(_filter_spans, recognizers))
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted_spans, ",")
