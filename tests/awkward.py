"""Generate a small test dataset dense in edge cases. All values, valid or malformed, are synthetic.

One hot card accounts for over a third of the rows, and one transaction is heavily duplicated. Timestamps tie or fall
exactly on window boundaries, amounts equal their limits, broker timestamps go backwards, and every nullable column
contains nulls.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import at, write_dataset

HOT_CARD_ID = "9000000000000001"
CARD_IDS = [
    HOT_CARD_ID,
    *(str(9000000000000002 + i) for i in range(14)),
    "",
    " 77",
    "7",
]
TERMINAL_IDS = list(range(1, 40))
# (postcode, latitude, longitude): a cluster, duplicate coordinates, the antimeridian, a pole, and invalid rows.
GAZETTEER_ROWS = [
    ("01001", "40.0", "-75.0"),
    ("1002.0", "40.1", "-75.1"),
    ("1003", "40.25", "-75.2"),
    ("1004", " 40.25 ", "-752e-1"),
    ("1005", "40.4", "-75.3"),
    ("2001", "34.0", "-118.0"),
    ("3001", "-17.0", "179.95"),
    ("3002", "-17.0", "-179.95"),
    ("4001", "90", "0"),
    ("4002", "89.9", "120"),
    ("5001", "NaN", "1"),
    ("5001", "10", "10"),
    ("5002", "91", "0"),
    ("1001", "0", "0"),
    ("none", "1", "1"),
    (None, None, None),
]
POSTCODES = [
    1001,
    1001,
    1001,
    1002,
    1002,
    1003,
    1004,
    1005,
    2001,
    3001,
    3002,
    4001,
    4002,
    5001,
    5002,
    9999,
]
AMOUNTS = [1000] * 12 + [
    1,
    100,
    101,
    0,
    -250,
    1007,
    1007,
    4999,
    5000,
    5001,
    8_589_934_597,
]
STATUSES = ["GENUINE"] * 12 + ["FRAUD"] * 3 + ["genuine", "FRAUD ", ""]
GAP_SECONDS = [0, 0, 1, 60, 299, 300, 600, 1800, 1801, 3600]


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    rng = _RandomDataGenerator(seed)
    ledger = _generate_ledger(rng)
    return write_dataset(
        output_dir,
        card_transactions=ledger,
        pos_messages=_generate_messages(rng, ledger),
        history_lines=_generate_history_lines(rng, ledger),
        card_profiles=[(HOT_CARD_ID, "2024-02-29T23:00:00.750Z", "200", "1001", "5000")]
        + [(card_id, *_generate_profile_fields(rng)) for card_id in CARD_IDS[3:]],
        profile_lines=_generate_profile_file_rows(rng),
        card_members=[
            (
                rng.choice(CARD_IDS),
                rng.or_null(rng.randrange(6), 0.2),
                _random_timestamp(rng),
            )
            for _ in range(45)
        ]
        * 2,
        member_scores=[
            (
                rng.randrange(5),
                rng.choice([150.0, 199.5, 200.0, 700.0, 800.0, None, float("nan")]),
                _random_timestamp(rng),
            )
            for _ in range(60)
        ],
        gazetteer=[
            (
                3 * i,
                *location,
                rng.choice(['Añ, "Old" Town', "", " Port ", None]),
                rng.choice(["A1", "A2", "", None]),
            )
            for i, location in enumerate(GAZETTEER_ROWS)
        ],
    )


class _RandomDataGenerator(random.Random):
    def or_null(self, value: object, null_probability: float = 0.04) -> object:
        return None if self.random() < null_probability else value

    def card(self) -> str | None:
        return self.or_null(
            HOT_CARD_ID if self.random() < 0.4 else self.choice(CARD_IDS)
        )


def _random_timestamp(rng: _RandomDataGenerator) -> datetime | None:
    return rng.or_null(at(days=-rng.randrange(0, 30, 3)), 0.2)


def _generate_ledger(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for _ in range(500):
        event_time = at(
            days=-rng.randrange(30),
            hours=rng.choice([0, 0, 1, 23]),
            seconds=rng.choice([0, 0, 0.25, 1]),
        )
        values = (
            rng.randrange(6),
            rng.choice(AMOUNTS),
            rng.choice(POSTCODES),
            rng.choice(TERMINAL_IDS),
            event_time,
        )
        rows.append(
            (rng.card(), *map(rng.or_null, values), rng.or_null(rng.choice(STATUSES)))
        )
    rows += [
        (HOT_CARD_ID, 1, 1000, 1001, 1, at(days=-3), rng.choice(STATUSES))
        for _ in range(120)
    ]
    return [
        (txn_id, *row)
        for txn_id, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_messages(rng: _RandomDataGenerator, ledger: list[tuple]) -> list[tuple]:
    rows, broker_time = [], at(hours=-6)
    for i in range(400):
        broker_time += timedelta(seconds=rng.choice(GAP_SECONDS))
        event_time = broker_time - timedelta(
            seconds=rng.choice([0] * 6 + GAP_SECONDS + [-3600, 3601, 400 * 86400])
        )
        values = (
            rng.card(),
            1,
            rng.choice(AMOUNTS),
            rng.choice(POSTCODES),
            rng.choice(TERMINAL_IDS),
            event_time,
        )
        if rng.random() < 0.1:
            values = rng.choice(ledger)[1:7]
        payload = (
            rng.choice(rows[-5:])[2]
            if rows and rng.random() < 0.1
            else _random_payload(rng, values)
        )
        rows.append(
            (
                7 * i,
                broker_time + timedelta(seconds=rng.choice([0] * 8 + [0.5, -20000])),
                payload,
            )
        )
    return rng.sample(rows, len(rows))


def _random_payload(rng: _RandomDataGenerator, values: tuple) -> str | None:
    card_id, *numeric_values, event_time = values
    fields = {
        "card_id": card_id,
        "transaction_dt": _random_time_string(rng, event_time),
    }
    for name, value in zip(
        ("member_id", "amount", "postcode", "pos_id"), numeric_values
    ):
        fields[name] = rng.choice(
            [
                value,
                _random_number_string(rng, value),
                None if value is None else value + 0.5,
            ]
        )
    payload = json.dumps(fields)
    edge_cases = [
        json.dumps(payload),
        f"relay {payload} ok",
        f"{{\n{payload}",
        f'{payload}{{"amount": 1}}',
        payload[:-5],
        "{}",
        "",
        None,
    ]
    return rng.choice(edge_cases) if rng.random() < 0.15 else payload


def _random_number_string(rng: _RandomDataGenerator, value: int | None) -> str:
    if value is None:
        return ""
    return rng.choice(
        [str(value)] * 20 + [f" {value:+08d}.9 ", "1e3", "9" * 20, "１２"]
    )


def _random_time_string(rng: _RandomDataGenerator, timestamp: datetime | None) -> str:
    if timestamp is None or rng.random() < 0.03:
        return rng.choice(
            ["", "31-02-2024 10:00:00", "1-3-2024 10:00:00", "01-03-2024 24:00:00"]
        )
    return timestamp.strftime("%d-%m-%Y %H:%M:%S")


def _generate_history_lines(
    rng: _RandomDataGenerator, ledger: list[tuple]
) -> list[tuple]:
    lines = []
    for _, card_id, *numeric_values, event_time, status in ledger:
        line = ",".join(
            [
                card_id or "",
                *(_random_number_string(rng, n) for n in numeric_values),
                _random_time_string(rng, event_time),
                status or "",
            ]
        )
        edge_cases = [
            f"\t {line} \r",
            f'{line},"a, b"',
            line[:20],
            "",
            "card_id,member_id",
            "CARD_ID,b,c,d,e,f,g",
        ]
        lines.append(rng.choice(edge_cases) if rng.random() < 0.15 else line)
    return rng.sample([(5 * i, line) for i, line in enumerate(lines)], len(lines))


def _generate_profile_fields(rng: _RandomDataGenerator) -> tuple:
    return (
        rng.choice(
            [
                "2024-02-29T12:00:00.000Z",
                "2024-03-01 06:00:00",
                "2024-02-30 00:00:00",
                "nan",
                None,
            ]
        ),
        rng.choice(["700"] * 8 + ["200.0", "199.9", "NaN", "", "good"]),
        rng.choice(["1001", "2001.0", "5001", "Q9", None]),
        rng.choice(["5000"] * 6 + ["1.0E3", " 1e10 ", "1e999", "nan", None]),
    )


def _generate_profile_file_rows(rng: _RandomDataGenerator) -> list[tuple]:
    column_names = ["card_id", "transaction_dt", "score", "postcode", "UCL", "remark"]
    rows = []
    for file_index, hour in enumerate([30, 2, 2, 12, 50]):
        column_order = rng.sample(range(6), 6)
        lines = [
            ",".join(f'"{column_names[i]}"' for i in column_order).replace(
                "UCL", "limit" if file_index == 3 else "UCL"
            )
        ]
        for _ in range(25):
            card_id = rng.choice(["{}", "{}.0", " {} "]).format(rng.card() or "")
            values = [
                card_id,
                *(value or "" for value in _generate_profile_fields(rng)),
                '"a, ""b"""',
            ]
            fields = [values[i] for i in column_order]
            lines.append(
                ",".join(rng.choice([fields] * 8 + [fields[:4], [*fields, "x"], []]))
            )
        rows += [
            (10 * i + file_index, f"file{file_index}.csv", at(hours=hour), line)
            for i, line in enumerate(lines)
        ]
    return rng.sample(rows, len(rows))
