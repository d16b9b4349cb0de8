"""Analysis of the card-terminal graph: fraud rings, their 2-core, and risk propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
)

from tillwatch.functions.rules import is_fraud, is_judged, all_not_null, total_amount
from tillwatch.operators.graph import connected_components, two_core
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize, release

PROPAGATION_STEPS = 10
# The fraction of a node's risk that comes from its neighbours; the rest comes from its own fraud rate.
DAMPING = 0.85


def fraud_links(ledger: DataFrame) -> DataFrame:
    """Return one row per card-terminal pair with a fraudulent transaction."""
    frauds = ledger.filter(is_fraud() & all_not_null("card_id", "pos_id"))
    links = frauds.groupBy("card_id", "pos_id").agg(
        count("*").alias("fraud_txns"), total_amount().alias("amount")
    )
    return materialize(links, "fraud-links")


def find_rings(links: DataFrame) -> DataFrame:
    """Return each linked card with its connected component's size, amount and id (the smallest terminal id).

    Cards only connect terminals, so components are computed over terminals alone: each of a card's terminals gets an
    edge to that card's smallest terminal id.
    """
    cards = links.groupBy("card_id").agg(
        F.min("pos_id").alias("node"), F.sum("amount").alias("amount")
    )
    edges = lookup_join(links, cards, "card_id").select(
        col("pos_id").alias("a"), col("node").alias("b")
    )
    components = connected_components(edges)
    members = lookup_join(cards, components, "node").withColumn(
        "ring_id", coalesce("component", "node")
    )
    terminal_counts = components.groupBy(col("component").alias("ring_id")).agg(
        count("*").alias("ring_terminals")
    )
    totals = (
        members.groupBy("ring_id")
        .agg(count("*").alias("ring_cards"), F.sum("amount").alias("ring_amount"))
        .join(terminal_counts, "ring_id", "left")
        .fillna({"ring_terminals": 1})
    )
    return lookup_join(members, totals, "ring_id").select(
        "card_id", "ring_id", "ring_cards", "ring_terminals", "ring_amount"
    )


def compute_two_core(links: DataFrame) -> DataFrame:
    """Return the links that remain after iteratively removing every card and terminal of degree 1."""
    core = two_core(
        links.select("card_id", "pos_id", "fraud_txns"), "card_id", "pos_id"
    )
    degrees = [
        col("left_links").alias("card_links"),
        col("right_links").alias("terminal_links"),
    ]
    return core.select("card_id", "pos_id", "fraud_txns", *degrees)


def propagate_risk(
    ledger: DataFrame, steps: int = PROPAGATION_STEPS, damping: float = DAMPING
) -> DataFrame:
    """Return each card's and terminal's own fraud rate, and its risk after ``steps`` iterations of propagation."""
    nodes, edges = _build_indexed_graph(ledger)
    own_risk = F.sum("fraud_txns") / F.sum("txns")
    damped_risk = (1 - damping) * own_risk + damping * F.sum(
        col("txns") * col("risk")
    ) / F.sum("txns")
    risks = nodes.select("node", col("own_risk").alias("risk"))
    for _ in range(steps):
        neighbour_risks = lookup_join(
            edges, risks.withColumnRenamed("node", "neighbour"), "neighbour"
        )
        updated_risks = materialize(
            neighbour_risks.groupBy("node").agg(damped_risk.alias("risk")), "risks"
        )
        release(risks)
        risks = updated_risks
    return nodes.join(risks, "node").select("kind", "node_id", "own_risk", "risk")


def _build_indexed_graph(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return card and terminal nodes, and edges in both directions. Numeric ids keep the iterative joins cheap."""
    pairs = materialize(
        ledger.filter(is_judged() & all_not_null("card_id", "pos_id"))
        .groupBy(col("card_id").alias("card"), "pos_id")
        .agg(count("*").alias("txns"), count_if(is_fraud()).alias("fraud_txns"))
        .select(
            "card", col("pos_id").cast("string").alias("terminal"), "txns", "fraud_txns"
        ),
        "pairs",
    )
    nodes = materialize(
        pairs.unpivot(["txns", "fraud_txns"], ["card", "terminal"], "kind", "node_id")
        .groupBy("kind", "node_id")
        .agg((F.sum("fraud_txns") / F.sum("txns")).alias("own_risk"))
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    for kind, endpoint in (("card", "node"), ("terminal", "neighbour")):
        pairs = lookup_join(
            pairs,
            nodes.filter(col("kind") == kind)
            .select("node_id", "node")
            .toDF(kind, endpoint),
            kind,
        )
    edges = materialize(
        pairs.select("node", "neighbour", "txns", "fraud_txns"), "edges"
    )
    return nodes, edges.union(edges.select("neighbour", "node", "txns", "fraud_txns"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards into rings connected by fraud at shared terminals."""
    return find_rings(fraud_links(Dataset(spark, data_dir).ledger))


def fraud_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2-core of the fraud graph, in which every card and terminal has at least two links."""
    return compute_two_core(fraud_links(Dataset(spark, data_dir).ledger))


def spread_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fraud risk between cards and terminals to highlight those closely connected to fraud."""
    return propagate_risk(Dataset(spark, data_dir).ledger)
