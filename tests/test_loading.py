"""Tests for jobs that ingest real files and databases and maintain stored tables. All file contents are synthetic."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    payload,
    records,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_dataset,
)
from tests.test_plans import get_query_plan
from tillwatch.definitions import build_sql_statement
from tillwatch.operators import joins
from tillwatch.operators.screening import screen_against_profiles, screen_in_order
from tillwatch.plans.ledger.quality import history_report
from tillwatch.plans.ledger.upkeep import (
    backfill,
    compact,
    load_history_file,
    create_ledger_table,
)
from tillwatch.plans.profiles.loads import (
    parse_or_quarantine_lines,
    change_log_table,
    extend_change_log,
    load_profile_files,
)
from tillwatch.plans.profiles.members import get_holders_with_scores, ingest
from tillwatch.plans.profiles.upkeep import (
    export_profiles,
    merge_new_limits,
    merge_new_scores,
)
from tillwatch.sources import members
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.gazetteer import load_gazetteer_file
from tillwatch.sources.ledger import (
    build_history_entries,
    ledger_table,
    build_stream_entries,
)
from tillwatch.sources.messages import TRANSACTION_SCHEMA
from tillwatch.sources.profile_store import ProfileStore
from tillwatch.sources.profiles import (
    PROFILE_FIELDS,
    ERROR_FLAG_COLUMNS,
    profile_table,
    with_null_lineage,
)
from tillwatch.sources.tables import Table

HEADER = "card_id,member_id,amount,postcode,pos_id,transaction_dt,status"


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def holders(awkward):
    return get_holders_with_scores(
        awkward.table("card_members"), awkward.table("member_scores")
    )


@pytest.mark.usefixtures("tiny_slices")
def test_history_load_assigns_ids_in_file_order_across_splits_and_overwrites_ledger(
    spark, tmp_path
):
    lines = [HEADER]
    for i in range(900):
        lines.append(f" 9000,1,{i},01001,7,01-03-2024 00:00:00,GENUINE,extra\r")
        if i % 400 == 0:
            lines += [HEADER, "a,b"]
    (tmp_path / "history.csv").write_text("\n".join([*lines, "", ",x,y,z,,never,"]))
    paths = [str(tmp_path / name) for name in ("history.csv", "ledger", "quarantine")]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        load_history_file(spark, *paths)
    first_load_rows = collect_sorted_tuples(ledger_table(spark, paths[1]).read())
    loaded_df = load_history_file(spark, *paths)
    expected = [(i, "9000", 1, i, 1001, 7, at(), "GENUINE") for i in range(900)]
    assert any("/txn_date=2024-03-01/" in file for file in loaded_df.inputFiles())
    assert collect_sorted_tuples(loaded_df) == [*expected, (900, *[None] * 7)]
    assert (
        collect_sorted_tuples(ledger_table(spark, paths[1]).read()) == first_load_rows
    )
    assert collect_sorted_tuples(Table(spark, paths[2], "raw_line string").read()) == [
        ("",),
        ("a,b",),
        ("a,b",),
        ("a,b",),
    ]


def test_history_report_counts_header_and_short_lines(spark):
    lines_df = create_df(
        spark, [(HEADER,), (HEADER,), ("",), ("1,2,3,4,5,6,7",)], "raw_line string"
    )
    assert collect_sorted_tuples(
        history_report(lines_df), "header_lines", "short_lines", "data_lines"
    ) == [(2, 1, 1)]


def test_postcode_deduplication_keeps_first_row_across_splits(spark, tmp_path):
    duplicates = ['01001,NaN,1,"Añ, ""Old""",A1', *["1001.0,2,2,Later,A2"] * 200]
    lines = [*duplicates, '7,-90,180,"",', "8,90.5,0, Far ,A3", "Q9,1,1,Nowhere,A4"]
    (tmp_path / "places.csv").write_text("\n".join(lines), encoding="utf-8")
    paths = [str(tmp_path / name) for name in ("places.csv", "places", "quarantine")]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        places_df = load_gazetteer_file(spark, *paths)
    assert collect_sorted_tuples(places_df) == [
        (7, -90, 180, True, "", None),
        (8, 90.5, 0, False, " Far ", "A3"),
        (1001, None, 1, False, 'Añ, "Old"', "A1"),
    ]
    assert collect_sorted_tuples(
        Table(spark, paths[2], "postcode string, town string").read()
    ) == [("Q9", "Nowhere")]


def test_profile_files_are_parsed_with_per_file_headers_and_upserted(spark, tmp_path):
    files = {
        "first/a.csv": "card_id,transaction_dt,score,postcode,UCL\r\n9007199254740993.0,,500,1,10\r\n2,,600,1,20\r\n",
        "first/b.csv": 'UCL,note,"card_id",score,postcode,transaction_dt\n21,"x,y",2\n1,2,3,4,5,6,7\n\n',
        "first/c.csv": "card_id,transaction_dt,score,postcode,limit\n2,,1,1,1\n",
        "second/a.csv": "card_id,transaction_dt,score,postcode,UCL\n"
        + "".join(f"3,,700,1,{n}\n" for n in range(7)),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    profiles_path = str(tmp_path / "profiles")
    quarantine_path = str(tmp_path / "quarantine")
    load_profile_files(spark, str(tmp_path / "first"), profiles_path, quarantine_path)
    profiles_df = load_profile_files(
        spark, str(tmp_path / "second"), profiles_path, quarantine_path
    )
    expected = [("2", 21, None), ("3", 6, 700), ("9007199254740993", 10, 500)]
    assert collect_sorted_tuples(profiles_df, "card_id", "ucl", "score") == expected
    versions_df = (
        ProfileStore(spark, profiles_path).versions.read().filter("card_id = '3'")
    )
    assert collect_sorted_tuples(versions_df, "version_no", "ucl") == [
        (1, 6),
        (2, 5),
        (3, 4),
        (4, 3),
        (5, 2),
    ]
    quarantined_rows = collect_sorted_tuples(
        Table(spark, quarantine_path, "problem string, raw_line string").read()
    )
    rejected_file_rows = [
        ("missing_column", line) for line in sorted(files["first/c.csv"].splitlines())
    ]
    assert quarantined_rows == [
        *rejected_file_rows,
        ("no_card_id", ""),
        ("too_many_fields", "1,2,3,4,5,6,7"),
    ]


@pytest.mark.parametrize(
    "paths", [["a.csv", "b.csv", "."], ["b.csv", "a.csv"], [".", "."]]
)
def test_files_with_same_load_time_yield_same_profiles_regardless_of_batching(
    spark, tmp_path, paths
):
    (tmp_path / "files").mkdir()
    for name, lines in (
        ("a.csv", "2,,500,1,20\n1,,500,1,100\n"),
        ("b.csv", "1,,500,1,999\n"),
    ):
        (tmp_path / "files" / name).write_text(
            f"card_id,transaction_dt,score,postcode,UCL\n{lines}"
        )
    profiles_path = str(tmp_path / "profiles")
    for path in paths:
        profiles_df = load_profile_files(
            spark,
            str(tmp_path / "files" / path),
            profiles_path,
            str(tmp_path / "quarantine"),
            at(),
        )
    assert collect_sorted_tuples(profiles_df, "card_id", "ucl") == [
        ("1", 999),
        ("2", 20),
    ]
    versions = collect_sorted_tuples(
        ProfileStore(spark, profiles_path).versions.read(),
        "card_id",
        "version_no",
        "ucl",
    )
    assert versions == [("1", 1, 999), ("1", 2, 100), ("2", 1, 20)]


def test_incremental_loads_and_replay_match_single_load(spark, tmp_path, awkward):
    parsed_df = parse_or_quarantine_lines(
        awkward.table("profile_lines"), str(tmp_path / "quarantine")
    )
    store = ProfileStore(spark, str(tmp_path / "profiles"))
    change_log = change_log_table(spark, str(tmp_path / "changes"))
    store.current.create_if_missing(with_null_lineage(awkward.profiles))
    extend_change_log(change_log, store.current.read())
    is_first_batch = col("loaded_at") < lit(at(hours=20))
    for batch_df in (
        parsed_df.filter(is_first_batch),
        parsed_df.filter(~is_first_batch),
        parsed_df,
    ):
        store.upsert(batch_df)
        extend_change_log(change_log, batch_df)
    tables_by_query = {
        "load_profiles": store.current,
        "profile_versions": store.versions,
        "profile_change_log": change_log,
    }
    for name, table in tables_by_query.items():
        expected = run_sql(awkward.folder, build_sql_statement(name))
        assert_same_rows(records(table.read().select(*expected[0])), expected)


def test_exported_profiles_round_trip(spark, tmp_path, data_dir):
    dataset = Dataset(spark, data_dir)
    ledger_df = dataset.ledger.filter(col("card_id").rlike("^[0-9]+$"))
    holders_df = get_holders_with_scores(
        dataset.table("card_members"), dataset.table("member_scores")
    )
    exported_df = export_profiles(ledger_df, holders_df, str(tmp_path / "files"))
    loaded_df = load_profile_files(
        spark, *(str(tmp_path / name) for name in ("files", "profiles", "quarantine"))
    )
    assert collect_sorted_tuples(
        loaded_df, "card_id", *PROFILE_FIELDS
    ) == collect_sorted_tuples(exported_df, "card_id", *PROFILE_FIELDS)


def test_member_ingestion_from_jdbc_matches_file_exports(spark, tmp_path, awkward):
    # Derby ships with Spark and runs in memory in its JVM. It does not support NaN, so NaN scores are written as null.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    jdbc_url = "jdbc:derby:memory:members;create=true"
    for name in members.SCHEMAS:
        df = awkward.table(name).replace(float("nan"), None)
        df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_url, name)
    partition_ids_df = members.read_member_table(
        spark, jdbc_url, "card_members"
    ).select(spark_partition_id())
    assert partition_ids_df.distinct().count() > 1
    ingest(spark, awkward.folder, str(tmp_path))
    jdbc_df = ingest(spark, jdbc_url, str(tmp_path))
    assert_same_rows(
        records(jdbc_df), run_sql(awkward.folder, build_sql_statement("ingest_members"))
    )
    ingested_table = Table(
        spark, str(tmp_path / "card_members"), members.SCHEMAS["card_members"]
    )
    assert collect_sorted_tuples(ingested_table.read()) == collect_sorted_tuples(
        awkward.table("card_members")
    )


def test_refreshes_update_only_target_columns_and_are_idempotent(
    spark, tmp_path, awkward, holders
):
    profiles = profile_table(spark, str(tmp_path))
    original_df = profiles.replace(with_null_lineage(awkward.profiles))
    verdicts_df = screen_in_order(awkward.messages, original_df, awkward.places)
    snapshots = []
    for _ in range(2):
        merge_new_limits(profiles, verdicts_df, awkward.ledger)
        merge_new_scores(profiles, holders)
        snapshots.append(collect_sorted_tuples(profiles.read()))
    assert snapshots[0] == snapshots[1] != collect_sorted_tuples(original_df)
    refreshed_columns = (
        *ERROR_FLAG_COLUMNS,
        *ERROR_FLAG_COLUMNS.values(),
        "bad_profile",
    )
    assert collect_sorted_tuples(
        profiles.read().drop(*refreshed_columns)
    ) == collect_sorted_tuples(original_df.drop(*refreshed_columns))
    scores = run_sql(
        awkward.folder,
        f"SELECT card_id, score FROM ({build_sql_statement('refresh_scores')})",
    )
    assert_same_rows(records(profiles.read().select("card_id", "score")), scores)


def test_new_score_repairs_profile_only_if_score_was_sole_invalid_field(
    spark, tmp_path
):
    raw_fields = {
        "1": ("oops", "100"),
        "2": ("oops", ""),
        "3": ("oops", "oops"),
        "4": ("", "oops"),
        "5": ("oops", "100"),
    }
    tables = {
        "card_profiles": [
            (card_id, None, score, None, ucl)
            for card_id, (score, ucl) in raw_fields.items()
        ],
        "pos_messages": [
            (int(card_id), at(), payload(card_id, 10, 0, at()))
            for card_id in raw_fields
        ],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    profiles = profile_table(spark, str(tmp_path / "profiles"))
    profiles.replace(with_null_lineage(dataset.profiles))
    merge_new_scores(
        profiles,
        create_df(
            spark,
            [(card_id, 500.0) for card_id in "1234"],
            "card_id string, score double",
        ),
    )
    verdicts = collect_sorted_tuples(
        screen_against_profiles(dataset.messages, profiles.read(), dataset.places),
        "card_id",
        "status",
    )
    assert [status for _, status in verdicts] == [
        "GENUINE",
        "GENUINE",
        "error",
        "error",
        "error",
    ]


def test_backfill_is_idempotent(awkward):
    ledger = create_ledger_table(awkward)
    history = collect_sorted_tuples(ledger.read())
    verdicts_df = screen_against_profiles(
        awkward.messages, awkward.profiles, awkward.places
    )
    inserted_count = backfill(ledger, verdicts_df).count()
    assert inserted_count > 0 and backfill(ledger, verdicts_df).count() == 0
    assert ledger.read().count() == len(history) + inserted_count
    assert collect_sorted_tuples(ledger.read().filter("origin = 'history'")) == history


def test_compaction_is_idempotent(awkward):
    ledger = create_ledger_table(awkward)
    compacted_df = compact(ledger)
    assert all("/txn_date=" in file for file in compacted_df.inputFiles())
    assert (
        compacted_df.agg(F.sum("copies")).first()[0]
        == awkward.ledger.count()
        > compacted_df.count()
    )
    assert collect_sorted_tuples(compact(ledger)) == collect_sorted_tuples(compacted_df)


def create_transactions_df(spark, id_column, *rows):
    full_rows = [
        (row_id, "1", None, amount, 0, 7, timestamp, status)
        for row_id, amount, timestamp, status in rows
    ]
    return create_df(
        spark, full_rows, f"{id_column} bigint, {TRANSACTION_SCHEMA}, status string"
    )


def test_compaction_shuffles_once_and_preserves_row_keys(spark, tmp_path):
    ledger = ledger_table(spark, str(tmp_path))
    history_df = build_history_entries(
        create_transactions_df(
            spark,
            "txn_id",
            *((n, n, at() if n < 3 else None, "FRAUD") for n in range(4)),
        )
    )
    ledger.replace(history_df.replace({"2": "imported", "3": None}, subset="row_key"))
    ledger.append(
        build_stream_entries(
            create_transactions_df(spark, "msg_id", (9, 0, at(), "GENUINE"))
        )
    )
    ledger.replace = Mock(wraps=ledger.replace)
    expected = [
        (0, "1.None.2024-03-01 00:00:00.9", 2),
        (1, "1", 1),
        (2, "imported", 1),
        (3, None, 1),
    ]
    assert (
        collect_sorted_tuples(compact(ledger), "amount", "row_key", "copies")
        == expected
    )
    assert get_query_plan(ledger.replace.call_args.args[0]).count(") Exchange") == 1


def test_backfill_with_stale_timestamps_shuffles_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    ledger = ledger_table(spark, str(tmp_path))
    stale_ts = at(days=-900)
    ledger.replace(
        build_history_entries(
            create_transactions_df(
                spark, "txn_id", (0, 1, stale_ts, None), (1, 2, at(days=-5), "GENUINE")
            )
        )
    )
    recent_rows = [
        (2, 3, at(), "GENUINE"),
        (3, 3, at(), "FRAUD"),
        (4, 3, at(), "GENUINE"),
        (5, 4, at(), "error"),
    ]
    ledger.append = Mock(wraps=ledger.append)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        inserted_df = backfill(
            ledger,
            create_transactions_df(
                spark,
                "msg_id",
                (0, 1, stale_ts, "FRAUD"),
                (1, 2, stale_ts, "FRAUD"),
                *recent_rows,
            ),
        )
        plan = get_query_plan(ledger.append.call_args.args[0])
    assert collect_sorted_tuples(inserted_df, "source_id", "status", "copies") == [
        (1, "FRAUD", 1),
        (2, "GENUINE", 2),
        (3, "FRAUD", 1),
    ]
    main_plan, subquery_plan = plan.split("===== Subqueries =====")
    assert (
        main_plan.count(") Exchange") == 1 and "BroadcastHashJoin LeftSemi" in main_plan
    )
    assert "hashpartitioning" not in subquery_plan
