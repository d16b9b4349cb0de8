"""Approximate queries using mergeable sketches: distinct counts, percentiles and set membership."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillwatch.functions.clock import utc_date
from tillwatch.functions.rules import is_genuine, is_judged, all_not_null
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.ledger.activity import compute_travel_metrics
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import with_area
from tillwatch.sources.tables import store
from tillwatch.workspace import generate_unique_path

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error below 1%.
REGISTER_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / accuracy.
AMOUNT_ACCURACY = 1_000
SPEED_ACCURACY = 10_000
AMOUNT_PERCENTILES = (50, 95, 99)
SPEED_PERCENTILES = (50, 75, 90, 95, 99)
# Setting six bits per pair, with three pairs per 64-bit word on average, gives about 0.2% false positives.
BITS_PER_PAIR = 6
PAIRS_PER_WORD = 3


def build_daily_card_sketches(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of card IDs per area and date."""
    return (
        with_area(
            ledger.filter(all_not_null("card_id", "transaction_dt")), places
        ).groupBy("area", utc_date("transaction_dt").alias("txn_date"))
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            count("*").alias("txns"),
            hll_sketch_agg(xxhash64("card_id"), REGISTER_BITS).alias("cards"),
        )
    )


def estimate_active_cards(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct cards per area, for each date and its trailing ``window_days``, using only the sketches."""
    is_same_day = col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("area", date_add("txn_date", "days_ago").alias("txn_date"))
        .agg(
            F.max(when(is_same_day, col("txns"))).alias("txns"),
            F.max(when(is_same_day, hll_sketch_estimate("cards"))).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("cards_week"),
        )
        .filter(all_not_null("txns"))
    )


def estimate_amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate the ``AMOUNT_PERCENTILES`` of each card's genuine amounts."""
    estimates = percentile_approx(
        "amount", [pct / 100 for pct in AMOUNT_PERCENTILES], AMOUNT_ACCURACY
    )
    percentile_columns = (
        estimates[i].alias(f"p{pct}") for i, pct in enumerate(AMOUNT_PERCENTILES)
    )
    genuine_txns = ledger.filter(is_genuine() & all_not_null("card_id", "amount"))
    return genuine_txns.groupBy("card_id").agg(
        count("*").alias("n_amounts"), *percentile_columns
    )


def estimate_speed_percentiles(ledger: DataFrame, places: DataFrame) -> DataFrame:
    """Estimate the ``SPEED_PERCENTILES`` of positive travel speeds for each transaction status."""
    positive_speeds = compute_travel_metrics(ledger.filter(is_judged()), places).filter(
        col("speed_kmh") > 0
    )
    estimates = percentile_approx(
        "speed_kmh", [pct / 100 for pct in SPEED_PERCENTILES], SPEED_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(SPEED_PERCENTILES)), "estimates")
    return (
        positive_speeds.groupBy("status")
        .agg(count("*").alias("n_speeds"), estimates.alias("estimates"))
        .select("status", "n_speeds", explode(by_percentile).alias("pct", "speed_kmh"))
        .select("status", "pct", "n_speeds", "speed_kmh")
    )


def build_pair_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of card-terminal pairs with a genuine transaction, as a table of 64-bit words.

    All bits of a pair lie in one word (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom
    filters", 2007), so a lookup is one equi-join and the filter never has to fit on one machine.
    """
    pairs = ledger.filter(is_genuine() & all_not_null("card_id", "pos_id"))
    num_distinct_pairs = pairs.agg(
        approx_count_distinct(xxhash64("card_id", "pos_id"))
    ).first()[0]
    num_words = num_distinct_pairs // PAIRS_PER_WORD + 1
    bloom_filter = pairs.groupBy(_word_index(num_words).alias("word")).agg(
        bit_or(_pair_bitmask()).alias("bits")
    )
    return bloom_filter.withColumn("words", lit(num_words).cast("bigint"))


def flag_new_pairs(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return messages with non-null card and terminal IDs, adding ``is_new``, which is never true for a known pair."""
    size_row = bloom_filter.select("words").first()
    probes = messages.filter(all_not_null("card_id", "pos_id")).withColumn(
        "word", _word_index(size_row.words if size_row else 1)
    )
    unset_bits = _pair_bitmask().bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    return lookup_join(probes, bloom_filter, "word").select(
        *messages.columns, (unset_bits != 0).alias("is_new")
    )


def _word_index(num_words: int) -> Column:
    return pmod(xxhash64("card_id", "pos_id"), lit(num_words))


def _pair_bitmask() -> Column:
    """Build a pair's bitmask, using consecutive six-bit chunks of a second hash as bit positions."""
    second_hash = xxhash64("pos_id", "card_id", lit(1))
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_PAIR)
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (call_function("shiftleft", one, position) for position in bit_positions),
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active cards per area from stored daily sketches."""
    dataset = Dataset(spark, data_dir)
    return estimate_active_cards(
        store(
            build_daily_card_sketches(dataset.ledger, dataset.places),
            generate_unique_path(spark, "card-summaries"),
        )
    )


def approx_card_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each card's genuine amounts, as limits robust to outliers."""
    return estimate_amount_percentiles(Dataset(spark, data_dir).ledger)


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel speed percentiles for genuine and fraudulent transactions, to calibrate the speed threshold."""
    dataset = Dataset(spark, data_dir)
    return estimate_speed_percentiles(dataset.ledger, dataset.places)


def approx_new_terminal_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages from a terminal where the card has no genuine transaction, using a stored Bloom filter."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = store(
        build_pair_bloom_filter(dataset.ledger),
        generate_unique_path(spark, "familiar-pairs"),
    )
    return flag_new_pairs(
        dataset.messages.select("msg_id", "card_id", "pos_id"), bloom_filter
    )
