"""PII detection and redaction using only column expressions: one narrow pass, with no shuffle or Python UDFs.

A regular expression finds candidate spans, a validator such as Luhn or mod-97 checks them, and nearby keywords raise
or lower their score. Offsets are zero-based code point positions, and end offsets are exclusive.

Patterns are possessive and anchored to the start of a run, so that megabytes of letters or digits take linear time
and cannot overflow the regex engine's stack.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tillwatch.llm.arrays import prefix_scan, bind

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _make_luhn_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    """Build a Luhn checksum validator for numbers with ``min_digits`` to ``max_digits`` digits."""

    def is_valid(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            value = (F.ascii(substring(reversed_digits, position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return acc + when(value > 9, value - 9).otherwise(value)

        checksum = aggregate(
            sequence(lit(1), length(reversed_digits)), lit(0), add_digit
        )
        return when(
            length(reversed_digits).between(min_digits, max_digits), checksum % 10 == 0
        )

    return lambda match: bind(reverse(_extract_digits(match)), is_valid)


def _has_valid_iban_checksum(match: Column) -> Column:
    """Check that the IBAN mod 97 is 1 after moving its first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(match, lit(5)), left(match, lit(4)))
    characters = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
    return size(characters).between(15, 34) & (
        aggregate(characters, lit(0), update_remainder) == 1
    )


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_valid_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Rule for one PII type. ``pattern`` must not match empty text, and runs only if the cheap ``hint`` regex matches."""

    kind: str
    pattern: str
    hint: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()


# Context keywords that indicate a card number, a phone number, or a non-personal identifier.
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_ITEM_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku", "version")

# High-confidence formats: context cannot push their score below the default threshold.
DISTINCTIVE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.9,
        supporting=("email", "e-mail", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9]\.[0-9]",
        score=0.8,
        confirm=_has_valid_octets,
        supporting=("ip", "host", "server", "client", "address"),
        opposing=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        "[0-9]",
        0.85,
        _make_luhn_validator(16, 19),
        _CARD_WORDS,
        _ITEM_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        0.8,
        _has_valid_phone_length,
        _PHONE_WORDS,
        _ITEM_WORDS,
    ),
)
# Ambiguous formats: context can move their score above or below the threshold.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})\b",
        hint="[A-Z]{2}[0-9]{2}",
        score=0.75,
        confirm=_has_valid_iban_checksum,
        supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
        opposing=("serial", "tracking", "sku"),
    ),
    # A card number that is shorter than usual, or is directly followed by an expiry date or another number.
    Recognizer(
        "other_card",
        r"(?<![0-9.])[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])",
        hint="[0-9]{4}",
        score=0.5,
        confirm=_make_luhn_validator(13, 19),
        supporting=_CARD_WORDS,
        opposing=_ITEM_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        hint="[0-9]{4}",
        score=0.3,
        supporting=_PHONE_WORDS,
        opposing=_ITEM_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]{2}-",
        score=0.3,
        confirm=_is_valid_ssn,
        supporting=("ssn", "social security", "taxpayer"),
        opposing=_ITEM_WORDS,
    ),
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII spans that pass validation and score at least ``min_score``.

    A supporting keyword within ``context_chars`` of a span adds ``context_weight``, and an opposing one subtracts it.
    The context window stops at the adjacent candidate of the same kind.
    """

    distinctive: Sequence[Recognizer] = DISTINCTIVE_RECOGNIZERS
    contextual: Sequence[Recognizer] = CONTEXTUAL_RECOGNIZERS
    min_score: float = 0.5
    context_chars: int = 40
    context_weight: float = 0.3

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``pii_spans`` column with the spans detected in ``text``.

        Rows are processed independently and without truncation. Duplicate rows and other columns, including nulls,
        are preserved, and empty input gives empty output. A null or empty text has no spans.
        """
        return docs.withColumn("pii_spans", self.spans(col("text")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans merge into the first span's placeholder, and null text stays null. Rows are otherwise handled
        as in ``annotate``.
        """
        text = col("text")
        return docs.withColumn(
            "text", bind(self.spans(text), lambda spans: _redact_spans(text, spans))
        )

    def spans(self, text: Column) -> Column:
        """Return an array of ``(kind, start, end, score)`` structs, sorted by start and then longest first.

        Spans of different kinds may overlap, but a contextual span contained in an earlier span is dropped.
        """
        recognizers = [*self.distinctive, *self.contextual]
        span_arrays = [
            self._recognized(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]

        def drop_contained_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, index: (span["rank"] < len(self.distinctive))
                    | (span["end"] > _previous_span_end(max_ends, index)),
                )

            filtered_spans = bind(prefix_scan(spans["end"], greatest), filter_spans)
            fields = ("kind", "start", "end", "score")
            return transform(
                filtered_spans,
                lambda span: struct(*(span[name].alias(name) for name in fields)),
            )

        return bind(
            sort_array(flatten(array_compact(array(*span_arrays)))),
            drop_contained_spans,
        ).cast(SPANS_TYPE)

    def _recognized(self, text: Column, recognizer: Recognizer, rank: int) -> Column:
        """Return one recognizer's spans, or null. Offsets are prefix sums of the match and gap lengths."""
        matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
        matches_and_gaps = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )

        def locate_spans(parts: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                match = parts["matches"][index]
                fields = struct(
                    (end - length(match)).alias("start"),
                    (-end).alias("longest_first"),
                    lit(rank).alias("rank"),
                    end.alias("end"),
                    lit(recognizer.kind).alias("kind"),
                    self._score(
                        recognizer, parts["gaps"][index], parts["gaps"][index + 1]
                    ).alias("score"),
                )
                return (
                    when(recognizer.confirm(match), fields)
                    if recognizer.confirm
                    else fields
                )

            offset_deltas = transform(
                parts["matches"],
                lambda match, index: length(parts["gaps"][index]) + length(match),
            )
            spans = transform(prefix_scan(offset_deltas, operator.add), build_span)
            return F.filter(spans, lambda span: span["score"] >= self.min_score)

        return when(text.rlike(recognizer.hint), bind(matches_and_gaps, locate_spans))

    def _score(
        self, recognizer: Recognizer, text_before: Column, text_after: Column
    ) -> Column:
        width = lit(self.context_chars)
        context = concat_ws("\n", right(text_before, width), left(text_after, width))
        score = lit(recognizer.score)
        for keywords, sign in ((recognizer.supporting, 1), (recognizer.opposing, -1)):
            if keywords:
                has_keyword = context.rlike(
                    rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
                )
                score += when(has_keyword, sign * self.context_weight).otherwise(0.0)
        return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _previous_span_end(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 if there are none."""
    return coalesce(get(max_ends, index - 1), lit(0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in ``text`` with placeholders. Slicing as UTF-32 avoids a scan from the start for each offset."""

    def build_redacted_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            slice_bytes = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(inputs["wide"], start * 4 + 1, (end - start) * 4),
            )
            return decode(slice_bytes, "UTF-32")

        def render_gap_and_placeholder(span: Column, index: Column) -> Column:
            previous_end = _previous_span_end(inputs["reach"], index)
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(inputs["reach"], -1), length(text))
        return concat(
            array_join(transform(spans, render_gap_and_placeholder), ""), suffix
        )

    utf32_text = encode(make_valid_utf8(text), "UTF-32").alias("wide")
    max_ends = prefix_scan(spans["end"], greatest).alias("reach")
    return when(
        size(spans) > 0, bind(struct(utf32_text, max_ends), build_redacted_text)
    ).otherwise(text)
