"""Mix data sources to target weights with capped water-filling, using only DataFrame operations.

Each source is allocated a share of the budget proportional to its weight, capped at ``max_epochs`` times its size.
Any excess is redistributed to the other sources by weight until none exceeds its cap. Each source then contributes all
its documents once per full epoch, plus a seeded sample for the remaining partial epoch.

The resulting quota table has one row per source, so applying it does not shuffle the texts when there are few sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.shuffling import seeded_uniform, with_prefix_sum
from tillwatch.llm.words import word_count
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slices import Slices
from tillwatch.workspace import materialize


@dataclass(frozen=True)
class Mixture:
    """A data mixture of ``budget`` words (default: the corpus size), defined by a table of ``source`` and ``weight``.

    Null is treated as a regular source. Sources without a positive, finite weight contribute nothing, and duplicate
    entries for a source are summed. If the budget exceeds the sum of the caps, every source is sampled up to its cap.

    Null or empty texts have size 0. Texts are never truncated, so a source can miss its target by up to half a
    document. Duplicate rows are all counted, and rows with the same source and id (including null) are sampled
    together. Other columns have no effect, regardless of their names. Empty input produces empty output.
    """

    weights: DataFrame
    max_epochs: float = 3.0
    budget: float | None = None
    seed: int = 0

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return the ``size``, repeat count and words sampled for each row of ``doc_id``, ``source`` and ``text``."""
        sizes = self._sizes(docs)
        return lookup_join(sizes, self._quotas(sizes), "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _repeats()).alias("taken"),
            _repeats().alias("repeats"),
            "key.source",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, unchanged, repeated as many times as ``allot`` specifies."""
        keyed = docs.select(
            _null_safe_source_key(), self._draw(), struct("*").alias("row")
        )
        sampled = lookup_join(keyed, self._quotas(self._sizes(docs)), "key").filter(
            _repeats() > 0
        )
        return sampled.select("row", explode(sequence(lit(1), _repeats()))).select(
            "row.*"
        )

    def _draw(self) -> Column:
        return seeded_uniform(self.seed, "doc_id").alias("draw")

    def _sizes(self, docs: DataFrame) -> DataFrame:
        sizes = materialize(
            docs.select(
                "doc_id", _null_safe_source_key(), word_count("text").alias("size")
            ),
            "sizes",
        )
        return sizes.select("*", self._draw())

    def _quotas(self, sizes: DataFrame) -> DataFrame:
        """Return each source's target, number of full ``epochs`` and partial-epoch sampling threshold ``last_draw``."""
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = self._targets(sizes).withColumn("epochs", epochs)
        remainder = col("target") - col("epochs") * col("source_size")
        thresholds = (
            lookup_join(with_prefix_sum(sizes, "key", col("size")), targets, "key")
            .filter(col("before") + col("size") / 2 < remainder)
            .groupBy("key")
            .agg(F.max("draw").alias("last_draw"))
        )
        return materialize(targets.join(thresholds, "key", "left"), "quotas")

    def _targets(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's target word count with single-pass water-filling.

        Sources saturate in order of their cap-to-weight ratio. For each source, the level is the remaining budget per
        unit of remaining weight once all earlier sources are capped. The level rises as long as the capped sources
        would have exceeded their caps and falls afterwards, so its maximum is the level that iterative capping and
        redistribution would converge to.
        """
        raw_weight = col("weight").cast("double")
        valid_weights = self.weights.filter(
            (raw_weight > 0) & (raw_weight < float("inf"))
        )
        weights = valid_weights.groupBy(_null_safe_source_key()).agg(
            F.sum(raw_weight).alias("weight")
        )
        totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = materialize(
            totals.join(weights, "key", "left").fillna({"weight": 0.0}), "sources"
        )
        total_words, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()

        cap = col("source_size") * float(self.max_epochs)
        weight = col("weight")
        active_sources = sources.filter(weight > 0).withColumns(
            {
                "full_at": cap / weight,
                "tie": xxhash64("key"),
                "caps_so_far": cap,
                "weight_so_far": weight,
            }
        )
        slices = Slices.plan(active_sources, [], ["full_at", "tie"])
        active_sources = slices.running(
            active_sources, {"caps_so_far": F.sum, "weight_so_far": F.sum}
        )
        remaining_words = (
            lit(total_words if self.budget is None else self.budget)
            - col("caps_so_far")
            + cap
        )
        remaining_weight = (
            greatest(lit(total_weight) - col("weight_so_far"), lit(0.0)) + weight
        )
        level = (
            active_sources.agg(F.max(remaining_words / remaining_weight)).first()[0]
            or 0.0
        )
        return sources.select(
            "key", "source_size", least(cap, weight * level).alias("target")
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted in code-point order with nulls last."""
    sources = materialize(docs.select("source").distinct(), "source-names")
    rank_input = sources.withColumns(
        {"is_null": col("source").isNull(), "rank": lit(1)}
    )
    ranked = Slices.plan(rank_input, [], ["is_null", "source"]).running(
        rank_input, {"rank": F.sum}
    )
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[cycle_index].alias("weight")
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source").alias("key")


def _repeats() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
