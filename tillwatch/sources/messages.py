"""Decode raw POS terminal payloads into typed transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from tillwatch.functions.parsing import (
    evaluate_once,
    parse_terminal_time,
    parse_integer,
)
from tillwatch.functions.rules import all_not_null

MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, payload string"

# Transaction fields, in the order used by messages, history files and the ledger.
FIELDS = ("card_id", "member_id", "amount", "postcode", "pos_id", "transaction_dt")
TRANSACTION_SCHEMA = "card_id string, member_id bigint, amount bigint, postcode int, pos_id bigint, transaction_dt timestamp"
PAYLOAD_SCHEMA = ", ".join(f"{name} string" for name in FIELDS)

# Matches from the first "{" to the last "}" of the first line that has both. Anchoring keeps the search linear.
JSON_OBJECT_PATTERN = r"(?:\A|[\r\n])[^{\r\n]*+(\{[^\r\n]*\})"
# Matches unquoted numbers with a fraction or exponent, and -0. The JSON parser reformats these and may lose precision.
NONCANONICAL_NUMBER_PATTERN = (
    r'("(?:card_id|member_id|amount|postcode|pos_id)"\s*+:\s*+)'
    r"((?:-0(?![0-9])|-?(?:0|[1-9][0-9]*+)(?=[.eE]))(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
)
# Matches a card_id key whose value is an object or array. The JSON parser would use that raw JSON text as the id.
NESTED_CARD_ID_PATTERN = r'"card_id"(?=\s*+:\s*+[\[{])'
STRICT_JSON = {"allowNonNumericNumbers": "false"}


def decode(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` and add the six typed ``FIELDS`` to a batch or streaming DataFrame.

    Relays wrap the JSON object in other text or double-encode it as a string, so the object is extracted first.
    Malformed payloads never fail the job: unparseable values become null.
    """
    unescaped = replace(col("payload"), lit('\\"'), lit('"'))
    extracted = messages.withColumn(
        "_span", regexp_extract(unescaped, JSON_OBJECT_PATTERN, 1)
    )
    parsed = extracted.withColumn(
        "_parsed", from_json("_span", PAYLOAD_SCHEMA, STRICT_JSON)
    )
    # To limit cost, run the second, exact parse only on messages that may have been parsed incorrectly.
    has_decimal_point = concat_ws("", *(f"_parsed.{name}" for name in FIELDS)).contains(
        "."
    )
    needs_reparse = has_decimal_point | substring("_parsed.card_id", 1, 1).isin(
        "0", "{", "["
    )
    sanitized = regexp_replace(
        regexp_replace("_span", NONCANONICAL_NUMBER_PATTERN, '$1"$2"'),
        NESTED_CARD_ID_PATTERN,
        '""',
    )
    fields = when(
        needs_reparse, from_json(sanitized, PAYLOAD_SCHEMA, STRICT_JSON)
    ).otherwise(col("_parsed"))
    return with_typed_fields(
        parsed.withColumn("_fields", evaluate_once(fields)).select(
            *messages.columns, "_fields.*"
        )
    )


def with_typed_fields(df: DataFrame) -> DataFrame:
    """Parse the string ``FIELDS`` into their types. Card ids remain strings, as most are too long for a double."""
    return df.withColumns(
        {
            "member_id": parse_integer(col("member_id")),
            "amount": parse_integer(col("amount")),
            "postcode": parse_integer(col("postcode"), "int"),
            "pos_id": parse_integer(col("pos_id")),
            "transaction_dt": parse_terminal_time(col("transaction_dt")),
        }
    )


def is_complete() -> Column:
    """Check that a decoded message has a non-null card id, amount and transaction timestamp."""
    return all_not_null("card_id", "amount", "transaction_dt")
