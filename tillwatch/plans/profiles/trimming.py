"""Control limits over a card's full genuine history, iteratively trimming amounts above the limit (sigma clipping).

Trimming always leaves a prefix of a card's sorted amounts, so prefix sums give the limit for every possible
iteration. It converges at the largest amount that is within the limit of its own prefix, because adding larger
amounts never lowers the limit below such an amount. The ledger is therefore read once, regardless of the number of
iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    max_by,
    rint,
    sort_array,
    sqrt,
    struct,
    try_multiply,
    try_subtract,
    try_sum,
    when,
)

from tillwatch.functions import moments
from tillwatch.functions.rules import holds, is_genuine, all_not_null
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.slices import Slices
from tillwatch.sources.dataset import Dataset
from tillwatch.workspace import materialize

# Maximum number of distinct outliers per card collected into one array when counting trimming iterations.
OUTLIERS_PER_PAGE = 100_000
# A limit within this relative tolerance of an integer may have crossed it through floating-point rounding.
_ROUNDING_TOLERANCE = 1e-12
_MAX_DECIMAL = "9" * 38


def compute_trimmed_limits(
    ledger: DataFrame, page_size: int = OUTLIERS_PER_PAGE
) -> DataFrame:
    """Compute each card's trimmed limit, kept and dropped counts, and the number of iterations that dropped amounts."""
    prefixes = materialize(
        _with_prefix_limits(_compute_prefix_sums(ledger)), "prefixes"
    )
    is_within_limit = ~col("is_outlier")
    n_kept = F.max(when(is_within_limit, col("n")))
    card_limits = prefixes.groupBy("card_id").agg(
        n_kept.alias("n_kept"),
        (F.max("n") - n_kept).alias("n_dropped"),
        max_by("ucl", when(is_within_limit, col("rank"))).alias("ucl"),
        F.max(when(is_within_limit, col("rank"))).alias("last_kept"),
    )
    card_limits = materialize(card_limits, "trimmed")
    outlier_index = col("rank") - col("last_kept") - 1
    outliers = lookup_join(
        prefixes.filter("is_outlier"), card_limits, "card_id"
    ).filter(outlier_index >= 0)
    paged_outliers = outliers.select(
        "card_id", "amount", "allowed", floor(outlier_index / page_size).alias("page")
    )
    num_iterations = coalesce("walk.steps", lit(0)).alias("rounds")
    joined_df = card_limits.join(
        _count_trim_steps(materialize(paged_outliers, "outliers")), "card_id", "left"
    )
    return joined_df.select("card_id", "n_kept", "n_dropped", num_iterations, "ucl")


def _compute_prefix_sums(ledger: DataFrame) -> DataFrame:
    """Compute the ``rank`` and inclusive prefix sums for each card and distinct amount, in ascending amount order."""
    amount_counts = (
        ledger.filter(is_genuine() & all_not_null("card_id", "amount"))
        .groupBy("card_id", "amount")
        .count()
    )
    decimal_amount = col("amount").cast(moments.WIDE_DECIMAL_TYPE)
    double_amount = col("amount").cast("double")
    frequency = col("count")
    terms = {
        "rank": lit(1).cast("bigint"),
        "n": frequency,
        "total": double_amount * frequency,
        "squares": double_amount * double_amount * frequency,
        "exact_total": decimal_amount * frequency,
        # The sum would skip a null from overflow, so substitute the maximum decimal to propagate the overflow.
        "exact_squares": coalesce(
            try_multiply(decimal_amount * decimal_amount, frequency),
            lit(_MAX_DECIMAL).cast(moments.WIDE_DECIMAL_TYPE),
        ),
    }
    slices = Slices.plan(amount_counts, ["card_id"], ["amount"])
    return slices.running(
        amount_counts.withColumns(terms).drop("count"), dict.fromkeys(terms, try_sum)
    )


def _with_prefix_limits(prefixes: DataFrame) -> DataFrame:
    """Add each prefix's limit, the floor of that limit, and whether the prefix's largest amount exceeds it."""
    exact_scatter = moments.scatter_from_sums(col("exact_total"), col("exact_squares"))
    approx_scatter = F.abs(col("n") * col("squares") - F.pow("total", 2))
    ucl = col("ucl")
    rounded_ucl = rint("ucl").try_cast("bigint")
    scaled_deviation = try_subtract(
        rounded_ucl.cast(moments.WIDE_DECIMAL_TYPE) * col("n"), "exact_total"
    )
    exceeds_exact_ucl = (scaled_deviation > 0) & (
        try_multiply(scaled_deviation, scaled_deviation)
        > try_multiply(exact_scatter, lit(moments.SIGMAS**2))
    )
    is_near_integer = F.abs(ucl - rounded_ucl) <= _ROUNDING_TOLERANCE * (
        F.abs(ucl) + moments.population_stddev()
    )
    ucl_floor = rounded_ucl - coalesce(
        when(is_near_integer, exceeds_exact_ucl), rounded_ucl > ucl
    ).cast("bigint")
    return (
        prefixes.withColumn(
            "root_scatter", sqrt(coalesce(exact_scatter.cast("double"), approx_scatter))
        )
        .withColumn("ucl", moments.upper_control_limit())
        .withColumn("allowed", ucl_floor)
        .withColumn(
            "is_outlier", holds((col("rank") > 1) & (col("amount") > col("allowed")))
        )
        .select("card_id", "amount", "rank", "n", "ucl", "allowed", "is_outlier")
    )


def _count_trim_steps(outliers: DataFrame) -> DataFrame:
    """Count each card's trimming iterations by scanning its outliers largest first, carrying state across pages."""

    def update_state(state: Column, outlier: Column) -> Column:
        next_state = struct(
            (state["steps"] + 1).alias("steps"), outlier["allowed"].alias("allowed")
        )
        return when(outlier["amount"] > state["allowed"], state).otherwise(next_state)

    initial_state = struct(
        lit(0).alias("steps"), lit(None).cast("bigint").alias("allowed")
    )
    sorted_outliers = sort_array(collect_list(struct("amount", "allowed")), asc=False)
    updated_state = aggregate("outliers", coalesce("walk", initial_state), update_state)
    card_states = outliers.select("card_id", initial_state.alias("walk")).limit(0)
    max_page = outliers.agg(F.max("page")).first()[0] or 0
    for page in range(max_page, -1, -1):
        page_outliers = (
            outliers.filter(col("page") == page)
            .groupBy("card_id")
            .agg(sorted_outliers.alias("outliers"))
        )
        card_states = page_outliers.join(card_states, "card_id", "left").select(
            "card_id", updated_state.alias("walk")
        )
        card_states = materialize(card_states, "walks") if page else card_states
    return card_states


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's control limit with outliers removed, so that they cannot inflate it."""
    return compute_trimmed_limits(Dataset(spark, data_dir).ledger)
