"""Tests for parsing messages and profile fields. All payloads, valid or corrupt, are synthetic."""

import json
import re
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from tests.support import at, create_df, payload, records, collect_sorted_tuples
from tillwatch.functions.parsing import split_csv_fields, unquote, parse_integer
from tillwatch.sources.messages import FIELDS, decode
from tillwatch.sources.profiles import parse_profile_fields
from tillwatch.streaming.feed import from_broker_records

VALID_PAYLOAD = payload("9007199254740993", 12, 1001, at(hours=9))
EXPECTED_FIELDS = ("9007199254740993", 1, 12, 1001, 7, at(hours=9))
NULL_FIELDS = (None,) * 6


def decode_and_collect(spark, payloads, *columns):
    decoded_df = decode(
        create_df(spark, enumerate(payloads), "msg_id bigint, payload string")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(decoded_df, "msg_id", *(columns or FIELDS))
    ]


def test_extracts_json_objects_from_wrapped_payloads(spark):
    wrapped = [
        VALID_PAYLOAD,
        json.dumps(VALID_PAYLOAD),
        f"INFO relay {VALID_PAYLOAD} ok",
        f"batch {{\n{VALID_PAYLOAD}\n}}",
        VALID_PAYLOAD + payload("2", 2, 2, at()),
        VALID_PAYLOAD.replace('"9007199254740993"', "9007199254740993"),
        VALID_PAYLOAD.replace("}", ', "reader": {"amount": 0}, "Amount": 5}'),
    ]
    assert decode_and_collect(spark, wrapped) == [EXPECTED_FIELDS] * len(wrapped)


def test_malformed_payloads_yield_rows_with_null_fields(spark):
    malformed = [
        None,
        "",
        "heartbeat",
        "{not json}",
        "[]",
        "{}",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace(", ", ",\n"),
        "{" * 200_000,
    ]
    assert decode_and_collect(spark, malformed) == [NULL_FIELDS] * len(malformed)


def test_adversarial_payloads_do_not_fail_job(spark):
    payloads = [
        '{"extra": ' + "[" * 20_000 + "]" * 20_000 + "}",
        '{"amount": ' + '{"a": ' * 5_000 + "1" + "}" * 5_001,
        '{"amount": 1e999999999999}',
        '{"amount": ' + "9" * 30_000 + "}",
        '{"amount": "' + " " * 30_000 + 'x"}',
        '{"card_id": "\\ud800", "amount": "\\u0000"}',
        '{"card_id": "$1\\x", "amount": 1.5}',
    ]
    assert decode_and_collect(spark, payloads, "amount") == [(None,)] * len(payloads)


def test_unquoted_decimals_preserve_precision(spark):
    payloads = [
        '{"card_id": 9007199254740993.0, "amount": 123456789012345678.9}',
        '{"card_id": ": 1.5,", "amount": 1e3}',
    ]
    expected = [("9007199254740993.0", 123456789012345678), (": 1.5,", None)]
    assert decode_and_collect(spark, payloads, "card_id", "amount") == expected


def test_unquoted_nan_and_infinity_are_malformed_json(spark):
    payloads = [
        VALID_PAYLOAD.replace("}", f', "rate": {token}}}')
        for token in ("NaN", "Infinity", "-Infinity")
    ]
    assert decode_and_collect(spark, payloads) == [NULL_FIELDS] * 3


def test_card_id_text_is_preserved_unless_nested(spark):
    cases = {
        "-0": "-0",
        "0": "0",
        "-0.50": "-0.50",
        '"[1]"': "[1]",
        '"{}"': "{}",
        '{"a":1}': None,
        "[1]": None,
    }
    payloads = [f'{{"card_id" : {card_id}, "amount": -0}}' for card_id in cases]
    assert decode_and_collect(spark, payloads, "card_id", "amount") == [
        (card_id, 0) for card_id in cases.values()
    ]


def test_numbers_must_fit_column_type(spark):
    numbers = [(2**63 - 1, 2**31 - 1), (2**63, 2**31), ("-12.7", "01001")]
    payloads = [payload("1", amount, postcode, at()) for amount, postcode in numbers]
    assert decode_and_collect(spark, payloads, "amount", "postcode") == [
        (2**63 - 1, 2**31 - 1),
        (None, None),
        (-12, 1001),
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    out_of_range = [
        "31-02-2024 10:00:00",
        "01-02-2024 24:00:00",
        "01-02-2024 10:00:60",
        "01-02-0000 10:00:00",
    ]
    malformed = [
        "1-2-2024 10:00:00",
        " 29-02-2024 23:59:59",
        "29-02-2024 23:59:59\n",
        "2024-02-29 10:00:00",
    ]
    texts = ["29-02-2024 23:59:59", *out_of_range, *malformed]
    timestamps = decode_and_collect(
        spark,
        [json.dumps({"transaction_dt": text}) for text in texts],
        "transaction_dt",
    )
    assert timestamps == [(at(seconds=-1),)] + [(None,)] * (len(texts) - 1)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789 +-.e\n\t１", max_size=6), min_size=60, max_size=60))
def test_parse_integer_matches_reference_parser(spark, texts):
    def reference_parse_integer(text):
        integer_part, _, fraction = text.strip(" ").partition(".")
        return (
            int(integer_part)
            if re.fullmatch("[+-]?[0-9]+", integer_part)
            and re.fullmatch("[0-9]*", fraction)
            else None
        )

    parsed_df = create_df(spark, enumerate(texts), "id int, text string").select(
        "id", parse_integer(col("text"))
    )
    assert [value for _, value in collect_sorted_tuples(parsed_df)] == [
        reference_parse_integer(text) for text in texts
    ]


def test_blank_profile_fields_disable_rule_and_unparseable_fields_invalidate_profile(
    spark,
):
    six_pm = datetime(2024, 1, 2, 18, tzinfo=UTC)
    cases = [
        (
            (" 6.5751E3 ", "542.0", "4048.0", "2024-01-02T18:00:00.999Z"),
            (6575.1, 542.0, False, 4048, six_pm),
        ),
        (
            ("NaN", "", "nan", " 2024-01-02 18:00:00 "),
            (None, None, False, None, six_pm),
        ),
        (
            ("13,611.00", "5", "Q9", "2024-01-02T18:00:00Z"),
            (None, 5.0, True, None, None),
        ),
        (("1e999", None, None, "2024-02-30 00:00:00"), (None, None, True, None, None)),
        (("1", "5d", "", None), (1.0, None, True, None, None)),
    ]
    schema = "id int, ucl string, score string, postcode string, transaction_dt string"
    raw_df = create_df(
        spark, [(i, *raw_fields) for i, (raw_fields, _) in enumerate(cases)], schema
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(raw_df.select("id", *parse_profile_fields()))
    ] == [expected for _, expected in cases]


def test_parses_quoted_csv_fields_of_any_length(spark):
    long_field = 'say "hi", ' * 20_000
    line = 'a,,"b,c","","' + long_field.replace('"', '""') + '",'
    unquoted = transform(split_csv_fields(col("line")), unquote).alias("fields")
    fields_df = create_df(spark, [(line,)], "line string").select(unquoted)
    assert records(fields_df) == [{"fields": ["a", "", "b,c", "", long_field, ""]}]


def test_broker_record_ids_are_deterministic_and_increase_within_partition(spark):
    broker_df = create_df(
        spark,
        [
            (3, 0, at(), VALID_PAYLOAD.encode()),
            (0, 1, at(), b"\xff\xfe"),
            (3, 1, at(), None),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = decode(from_broker_records(broker_df))
    expected = [
        (3, VALID_PAYLOAD, 12),
        (65536, "\N{REPLACEMENT CHARACTER}" * 2, None),
        (65539, None, None),
    ]
    assert collect_sorted_tuples(messages_df, "msg_id", "payload", "amount") == expected
