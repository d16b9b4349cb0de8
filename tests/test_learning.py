"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

import itertools
import math
import os
import shutil
import statistics

import duckdb
import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    area_under_roc,
    assert_same_rows,
    at,
    create_df,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_dataset,
)
from tillwatch.definitions import build_sql_statement
from tillwatch.learning import classifier, fraud_model
from tillwatch.learning.anomalies import learn_anomaly_scores
from tillwatch.learning.features import TRAINING_CUTOFF, before
from tillwatch.learning.live_scores import stream_model_scores
from tillwatch.learning.segments import (
    SPENDING_FEATURES,
    learn_card_segments,
    with_segment,
)
from tillwatch.learning.tuning import learn_rule_thresholds, learn_spending_limits
from tillwatch.operators import joins, slices
from tillwatch.plans.profiles.members import with_point_in_time_score
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import Table


@pytest.fixture(scope="module")
def outcomes(data_dir):
    rows = run_sql(
        data_dir,
        "SELECT txn_id, status FROM card_transactions WHERE status IN ('FRAUD', 'GENUINE')",
    )
    return {row["txn_id"]: row["status"] == "FRAUD" for row in rows}


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    dataset = Dataset(spark, data_dir)
    model_dir = str(tmp_path_factory.mktemp("model"))
    features_df = fraud_model.build_ledger_features(
        dataset.ledger, dataset.table("member_scores"), dataset.places
    )
    scores = dict(
        collect_sorted_tuples(
            fraud_model.train_and_score(features_df, model_dir),
            "txn_id",
            "fraud_probability",
        )
    )
    return features_df.where(~before(TRAINING_CUTOFF)), scores, model_dir


@pytest.fixture(scope="module")
def later_outcomes_changed(awkward_dir, tmp_path_factory):
    relabelled_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("changed") / "data"
    )
    duckdb.sql(
        f"""SELECT * REPLACE (if(transaction_dt >= '{TRAINING_CUTOFF}', 'FRAUD', status) AS status)
            FROM '{awkward_dir}/card_transactions.parquet'"""
    ).write_parquet(f"{relabelled_dir}/card_transactions.parquet")
    return str(relabelled_dir)


def align_scores_and_labels(scores, labels):
    return zip(
        *((score, labels[key]) for key, score in scores.items() if key in labels)
    )


def test_fraud_model_auc_and_calibration_on_holdout(spark, data_dir, trained, outcomes):
    _, scores, model_dir = trained
    holdout_sql = f"""SELECT txn_id FROM card_transactions
                WHERE transaction_dt >= '{TRAINING_CUTOFF}' AND card_id IS NOT NULL AND amount IS NOT NULL"""
    assert set(scores) == {row["txn_id"] for row in run_sql(data_dir, holdout_sql)}
    probabilities, labels = align_scores_and_labels(scores, outcomes)
    assert area_under_roc(probabilities, labels) >= 0.8
    assert 0.5 <= statistics.mean(probabilities) / statistics.mean(labels) <= 2
    report = collect_sorted_tuples(
        Table(
            spark, f"{model_dir}/quality", "labelled_txns bigint, area_under_roc double"
        ).read()
    )
    assert report == [
        (len(labels), pytest.approx(area_under_roc(probabilities, labels), abs=0.005))
    ]


def test_saved_model_reproduces_scores(trained):
    features_df, scores, model_dir = trained
    rescored_df = classifier.with_probability(
        PipelineModel.load(f"{model_dir}/model"), features_df
    )
    assert (
        dict(collect_sorted_tuples(rescored_df, "txn_id", "fraud_probability"))
        == scores
    )


def test_reasons_are_top_feature_contributions_for_high_scores(
    spark, data_dir, trained
):
    features_df, scores, model_dir = trained
    model = PipelineModel.load(f"{model_dir}/model")
    weights, expected = classifier.weights(model), []
    for row in records(features_df):
        contributions = sorted(
            ((weight * row[name], name) for name, weight in weights.items()),
            reverse=True,
        )
        if scores[row["txn_id"]] >= fraud_model.HIGH_PROBABILITY:
            top_positive = [
                (name, log_odds) for log_odds, name in contributions[:3] if log_odds > 0
            ]
            expected += [
                (row["txn_id"], rank, *reason)
                for rank, reason in enumerate(top_positive, 1)
            ]
    assert len(expected) > 100
    reasons_df = fraud_model.get_top_reasons(model, features_df)
    assert collect_sorted_tuples(
        reasons_df, "txn_id", "reason_rank", "feature", "log_odds"
    ) == sorted(expected)
    explanations = collect_sorted_tuples(
        fraud_model.explain_model_scores(spark, data_dir),
        "txn_id",
        "reason_rank",
        "feature",
    )
    assert explanations == sorted(reason[:3] for reason in expected)


@pytest.mark.parametrize(
    "query", [fraud_model.learn_fraud_model, stream_model_scores, learn_spending_limits]
)
def test_labels_at_or_after_training_cutoff_do_not_leak(
    spark, awkward_dir, later_outcomes_changed, query
):
    original = records(query(spark, awkward_dir))
    assert original and all(math.isfinite(list(row.values())[-1]) for row in original)
    assert_same_rows(records(query(spark, later_outcomes_changed)), original)


def test_streaming_scores_rank_labelled_fraud_above_genuine_messages(spark):
    # The smaller datasets have too few labelled frauds in the feed.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = dict(
        collect_sorted_tuples(
            stream_model_scores(spark, data_dir), "msg_id", "fraud_probability"
        )
    )
    assert set(scores) == {
        row["msg_id"]
        for row in run_sql(data_dir, build_sql_statement("messages"))
        if row["is_complete"]
    }
    labels = run_sql(
        data_dir,
        f"""SELECT msg_id, bool_or(status = 'FRAUD') AS fraud FROM ({build_sql_statement("messages")})
            JOIN card_transactions USING (card_id, amount, transaction_dt)
            WHERE status IN ('FRAUD', 'GENUINE') GROUP BY msg_id""",
    )
    assert sum(row["fraud"] for row in labels) >= 20
    assert (
        area_under_roc(
            *align_scores_and_labels(
                scores, {row["msg_id"]: row["fraud"] for row in labels}
            )
        )
        >= 0.7
    )
    profiled_messages = [
        row
        for row in run_sql(data_dir, build_sql_statement("profiled_messages"))
        if row["known_card"] and row["ucl"]
    ]
    over_limit_scores, within_limit_scores = (
        [
            scores[row["msg_id"]]
            for row in profiled_messages
            if row["is_complete"] and (row["amount"] > row["ucl"]) == is_over_limit
        ]
        for is_over_limit in (True, False)
    )
    assert len(over_limit_scores) > 100 and statistics.mean(
        over_limit_scores
    ) > 5 * statistics.mean(within_limit_scores)


def test_anomaly_scores_detect_fraud_without_labels(
    spark, data_dir, awkward_dir, later_outcomes_changed, outcomes
):
    scores = dict(
        collect_sorted_tuples(
            learn_anomaly_scores(spark, data_dir), "txn_id", "anomaly_score"
        )
    )
    assert area_under_roc(*align_scores_and_labels(scores, outcomes)) >= 0.75
    edge_case_rows = collect_sorted_tuples(learn_anomaly_scores(spark, awkward_dir))
    assert all(math.isfinite(score) for _, _, score in edge_case_rows)
    assert (
        collect_sorted_tuples(learn_anomaly_scores(spark, later_outcomes_changed))
        == edge_case_rows
    )


def test_clustering_converges_to_compact_segments(spark, data_dir):
    cards = learn_card_segments(spark, data_dir).toArrow().to_pandas()
    points = (
        (cards[list(SPENDING_FEATURES)] - cards[list(SPENDING_FEATURES)].mean())
        / cards[list(SPENDING_FEATURES)].std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [points[cards.segment == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cards.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cards)), cards.segment].sum()
        <= 0.5 * (points**2).sum()
    )


def test_cards_with_identical_features_form_one_segment(spark):
    features_df = create_df(
        spark,
        [(0.1, 0.7, 1.0)] * 9,
        ", ".join(f"{name} double" for name in SPENDING_FEATURES),
    )
    assert set(collect_sorted_tuples(with_segment(features_df), "segment")) == {(0,)}


def test_fitted_thresholds_match_or_beat_grid_search_and_report_correct_f1(
    spark, data_dir
):
    rows = run_sql(data_dir, build_sql_statement("rule_inputs"))

    def compute_f1(is_training, sigmas, min_score, max_speed):
        true_positives = misclassified = 0
        for row in rows:
            if (row["transaction_dt"] < TRAINING_CUTOFF) == is_training:
                over_limit = (
                    row["n"] > 0
                    and row["amount"]
                    > (row["total"] + sigmas * row["root_scatter"]) / row["n"]
                )
                flagged = (
                    over_limit
                    or row["score"] < min_score
                    or (row["speed_kmh"] or 0) > max_speed
                )
                true_positives += flagged and row["fraud"]
                misclassified += flagged != row["fraud"]
        return 2 * true_positives / (2 * true_positives + misclassified)

    [(*best_params, train_f1, test_f1, baseline_f1)] = collect_sorted_tuples(
        learn_rule_thresholds(spark, data_dir)
    )
    assert (train_f1, test_f1) == pytest.approx(
        (compute_f1(True, *best_params), compute_f1(False, *best_params))
    )
    assert baseline_f1 == pytest.approx(compute_f1(False, 3, 200, 900))
    param_grid = itertools.product(
        (2, 3, 4, 5), (150, 200, 250, 300), (300, 600, 900, 1200)
    )
    assert train_f1 >= max(compute_f1(True, *params) for params in param_grid)


def test_spending_limits_cover_holdout_amounts_and_vary_by_card(spark, data_dir):
    limits = dict(
        collect_sorted_tuples(
            learn_spending_limits(spark, data_dir), "card_id", "spend_limit"
        )
    )
    assert set(limits) == {
        row["card_id"] for row in run_sql(data_dir, "SELECT card_id FROM card_members")
    }
    rows = run_sql(
        data_dir,
        """SELECT card_id, amount, transaction_dt FROM card_transactions
           WHERE status = 'GENUINE' AND card_id IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL""",
    )
    holdout_rows = [
        row
        for row in rows
        if row["transaction_dt"] >= TRAINING_CUTOFF and row["card_id"] in limits
    ]
    amount_limit_pairs = [
        (row["amount"], limits[row["card_id"]]) for row in holdout_rows
    ]
    assert (
        0.92
        <= statistics.mean(amount <= limit for amount, limit in amount_limit_pairs)
        <= 0.97
    )
    global_limit = np.percentile(
        [row["amount"] for row in rows if row["transaction_dt"] < TRAINING_CUTOFF], 95
    )
    assert (
        statistics.median(limit for _, limit in amount_limit_pairs)
        <= 0.7 * global_limit
    )


@pytest.fixture(scope="module")
def busy_terminal(spark, tmp_path_factory):
    """Build features for synthetic cards sharing one terminal, joining its risks once by broadcast and once by shuffle."""
    statuses = ["FRAUD", *["GENUINE"] * 6]
    rows = [
        (
            n,
            str(n % 90),
            n % 90,
            900 if n % 7 else 5,
            0,
            7,
            at(hours=-n),
            statuses[n % 7],
        )
        for n in range(1000)
    ]
    dataset = Dataset(
        spark, write_dataset(tmp_path_factory.mktemp("busy"), card_transactions=rows)
    )
    tables = dataset.ledger, dataset.table("member_scores"), dataset.places
    broadcast_df = fraud_model.build_ledger_features(*tables)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        slices.HOT_ROWS_SETTING: "100",
    }
    with settings(spark, large_data_conf), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        return broadcast_df, fraud_model.build_ledger_features(*tables)


def test_skewed_terminal_features_are_computed_across_tasks(busy_terminal):
    broadcast_df, shuffled_df = busy_terminal
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_tuples(
                shuffled_df.groupBy("_metadata.file_path").count()
            )
        )
        < 500
    )
    assert collect_sorted_tuples(shuffled_df) == collect_sorted_tuples(broadcast_df)


def test_skewed_terminal_is_scored_from_multiple_files_with_same_probabilities(
    busy_terminal, tmp_path
):
    broadcast_df, shuffled_df = (
        fraud_model.train_and_score(features_df, f"{tmp_path}/{i}")
        for i, features_df in enumerate(busy_terminal)
    )
    assert (
        sum(duckdb.read_parquet(file).shape[0] > 0 for file in shuffled_df.inputFiles())
        > 1
    )
    assert not broadcast_df.isEmpty()
    assert_same_rows(records(shuffled_df), records(broadcast_df))


@pytest.mark.parametrize("busy_rows", [0, 400], ids=["even keys", "one busy key"])
def test_rows_sorted_per_task_stay_bounded_for_large_ledger(
    spark, tmp_path, monkeypatch, busy_rows
):
    # Synthetic cards, members and terminals. The hot key has fewer rows than an average shuffle partition.
    keys = [0 if n < busy_rows else n % 500 for n in range(2000)]
    statuses = ["FRAUD", *["GENUINE"] * 6]
    rows = [
        (n, str(key), key, 5 + n % 900, 0, key, at(hours=-n), statuses[n % 7])
        for n, key in enumerate(keys)
    ]
    scores = [(key, float(key), at(hours=-1000)) for key in range(500)]
    dataset = Dataset(
        spark, write_dataset(tmp_path, card_transactions=rows, member_scores=scores)
    )
    tables = dataset.ledger, dataset.table("member_scores"), dataset.places
    expected = collect_sorted_tuples(fraud_model.build_ledger_features(*tables))
    monkeypatch.setattr(slices, "MIN_SAMPLED_BYTES", 0)
    monkeypatch.setattr(slices, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 100, raising=False)
    by_member_df = with_point_in_time_score(*tables[:2])
    by_card_df = fraud_model.build_ledger_features(*tables)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    by_terminal_df = fraud_model.build_ledger_features(*tables)
    assert max(by_member_df.rdd.glom().map(len).collect()) < 300
    for features_df in (by_card_df, by_terminal_df):
        assert (
            max(
                row_count
                for _, row_count in collect_sorted_tuples(
                    features_df.groupBy("_metadata.file_path").count()
                )
            )
            < 300
        )
        assert collect_sorted_tuples(features_df) == expected
