"""Small synthetic test tables covering the edge cases the input can contain.

Values are sampled from short lists of edge cases so that ties, boundary values and nulls often
coincide. One customer has a third of the rows, and one record is replayed hundreds of times.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from ledgersift.schema import TRANSACTION_COLUMNS
from tests.support import make_amendment, csv_field, make_txn

# Timestamps near the job cut-offs, a leap day and a daylight saving time transition.
_BASE_TIMESTAMPS = [
    datetime(2022, 12, 31, 23, 30),
    datetime(2023, 3, 12, 1, 30),
    datetime(2023, 6, 30, 23),
    datetime(2023, 9, 28, 23),
    datetime(2023, 12, 31, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 28, 12),
]
_EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    60,
    120,
    121,
    1800,
    1801,
    3600,
    3601,
    86_400,
    259_200,
    259_201,
    604_800,
]
_ARRIVAL_DELAYS_SECONDS = [-5, 0, 0, 3600, 3601, 86_400, 86_401, 5_000_000]
_MAX_AMOUNT = "9999999999999999.99"

_COLUMN_VALUES = {
    "customer_id": [1] * 10 + [None, -7, 2**62, *range(2, 18)],
    "account_type": ["Savings", "savings ", "Épargne", "", None],
    "transaction_direction": ["Debit"] * 8
    + ["debit", "Credit", "CREDIT", "DR", "", None],
    "merchant_category": ["Food"] * 8
    + ["food ", "Café & Bakery", 'a "b", c', "", None],
    "state": [
        "Norvane",
        "NORVANE",
        "D'Arvenne",
        "Ivenmoor/Saltreach",
        "007",
        "a=b%c ",
        "",
        None,
    ],
    "credit_score": [299, 300, 579, 580, 700, 700, 850, 851, None],
    "transaction_status": [
        *["Success", "Failed"] * 7,
        *["success", "Success ", "Pending", "PENDING", "Reversed", "", None],
    ],
    "channel": ["Web"] * 12 + [" Web ", 'a,"b"\\', "two\nlines", "😀", "Ａ", "", None],
    "kyc_status": ["Verified"] * 3
    + ["verified", "Verified ", "Vérifié", "Pending", None],
    "is_fraud": [0] * 14 + [1, 2, -1, None],
    "counterparty_id": [1, 1, 1, None, *range(2, 18)],
    "narration": [
        *["SHOP REF1", "A REFUND REF2 REF3", " REF4", 'gift, "big"', "счёт оплачен"],
        *["a\\\\b, c", "cut\roff", "", None],
    ],
}
_AMOUNTS = ["100"] * 9 + [
    "300",
    "300.01",
    "0",
    "-19.50",
    "40000",
    "50000",
    "50000.01",
    None,
]
_BALANCES = ["499.99", "500", "600", "400", "-0.01", None]

# Malformed or non-standard text to substitute for a CSV field's value.
_BAD_FIELDS = [
    *[
        "N/A",
        " 12",
        "+7",
        "-0",
        "1e3",
        "12.345",
        "-0.005",
        '"1,234.50"',
        '""',
        "2147483648",
    ],
    *[
        "9223372036854775808",
        "99999999999999999.00",
        "2023-02-30",
        "2023-2-3",
        "31/01/2024",
    ],
    *[
        "9:05",
        "19:05",
        "9:05:07",
        "2023-03-12 02:30:00.000000",
        "2023-01-01 24:00:00.000000",
    ],
]
_BAD_LINES = [
    *["", "   ", "\t", "\r", "*** junk ***", "# remark", ",,,", "7,8\r"],
    *['5,6,2023-01-01,"never closed, 7', '5,6,2023-01-01,"closed" ,7'],
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = Random(seed)
    candidates = (_generate_transaction(rng) for _ in range(1500))
    unique_txns = list(
        {
            (row["transaction_id"], row["received_at"]): row for row in candidates
        }.values()
    )
    replayed_txn = make_txn(
        3,
        "-1",
        _BASE_TIMESTAMPS[2],
        transaction_status=rng.choice(["Success", "Pending"]),
    )
    rows = unique_txns + rng.sample(unique_txns, 60) + [replayed_txn] * 400
    rng.shuffle(rows)
    return {
        "bank_txns": rows,
        "txn_amendments": _generate_amendments(rng, unique_txns),
        "txn_csv_lines": _generate_csv_lines(rng),
        "usd_rates": _generate_rates(rng),
        "risk_policies": [_policy(rng, policy_id) for policy_id in range(1, 4)],
    }


def _generate_transaction(rng: Random) -> dict:
    event_time = rng.choice(_BASE_TIMESTAMPS) + timedelta(
        seconds=rng.choice(_EVENT_GAPS_SECONDS)
    )
    delay = timedelta(
        seconds=rng.choice(_ARRIVAL_DELAYS_SECONDS),
        microseconds=rng.choice([0, 0, 999_999]),
    )
    row = make_txn(
        rng.randrange(4000),
        rng.choice(_AMOUNTS),
        event_time,
        received_at=event_time + delay,
    )
    row |= {name: rng.choice(choices) for name, choices in _COLUMN_VALUES.items()}
    balance = rng.choice(_BALANCES)
    row |= {"account_balance": balance and Decimal(balance), "device_id": None}
    rare_overrides = [
        {"transaction_id": None},
        {"transaction_date": rng.choice([None, date(1969, 12, 31), date(2033, 7, 21)])},
        {
            "transaction_time": rng.choice(
                [None, "24:00:00", "9:05", "unknown", "10:00:00\n"]
            )
        },
        {"transaction_hour": rng.choice([None, -1, 5, 6, 17, 18, 24])},
        {"transaction_amount": Decimal(_MAX_AMOUNT) * rng.choice([1, -1])},
        {"account_balance": Decimal(_MAX_AMOUNT) * rng.choice([1, -1])},
        *[{"customer_id": rng.randrange(100, 200), "device_id": rng.randrange(90)}] * 4,
    ]
    return row | rng.choice(rare_overrides + [{}] * 30)


def _generate_amendments(rng: Random, transactions: list[dict]) -> list[dict]:
    pending = [row for row in transactions if row["transaction_status"] == "Pending"]
    targets = rng.sample(transactions, 120) + pending + [make_txn(9_999)]
    amendments = []
    for amendment_id in rng.sample(range(-5, 1000), 400):
        target = rng.choice(targets)
        hours = rng.choice([-72, -1, 0, 72, 3000])
        lag = timedelta(hours=hours, microseconds=rng.randint(-1, 1))
        row = _generate_transaction(rng) | {
            "transaction_id": target["transaction_id"],
            "received_at": target["received_at"] + lag,
        }
        change_type = rng.choice(
            ["UPSERT"] * 6 + ["DELETE", "DELETE", "upsert", "NOTE", None]
        )
        amendments.append(make_amendment(amendment_id, change_type, row))
    return amendments + rng.sample(amendments, 20)


def _generate_csv_lines(rng: Random) -> list[dict]:
    header = ",".join(TRANSACTION_COLUMNS)

    def generate_line(corruption_rate: float) -> str:
        fields = [csv_field(value) for value in _generate_transaction(rng).values()]
        if rng.random() < corruption_rate:
            fields[rng.randrange(len(fields))] = rng.choice(_BAD_FIELDS)
            fields = (fields + ["surplus", ""])[
                : rng.choice([3, 19, 20, 20, 20, 20, 21, 22])
            ]
        return ",".join(fields)

    long_narration_txn = make_txn(1, narration='word, "word" ' * 2000)
    lines_by_file = {
        -1: [
            header,
            *(generate_line(0) for _ in range(40)),
            ",".join(map(csv_field, long_narration_txn.values())),
        ],
        2: [header, *(generate_line(0.9) for _ in range(500)), *_BAD_LINES, header],
        3: [header],
        4: [header.replace(",state", ',"the, state"'), generate_line(0)],
        5: [None, generate_line(0), generate_line(0)],
        2**40: ["", generate_line(0)],
    }
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ][::-1]


def _generate_rates(rng: Random) -> list[dict]:
    rates = [
        {
            "rate_date": (timestamp + timedelta(days=day_offset)).date(),
            "usd_rate": rng.choice(
                [None, Decimal("0.27"), Decimal("0.270050"), Decimal(9999)]
            ),
            "published_at": timestamp + timedelta(hours=publish_delay_hours),
        }
        for timestamp in _BASE_TIMESTAMPS[1:]
        for day_offset in (0, 3)
        for publish_delay_hours in (0, 9)
    ]
    return rates + rates[:3]


def _policy(rng: Random, policy_id: int) -> dict:
    factors = ("fraud", "credit", "balance", "kyc", "amount")
    return {
        "policy_id": policy_id,
        "policy_name": f"proposal {policy_id}",
        **{f"{factor}_weight": rng.choice([0, 10, 40, -5]) for factor in factors},
        "credit_limit": rng.choice([580, 700]),
        "balance_limit": Decimal(rng.choice([0, 500])),
        "amount_limit": Decimal(rng.choice([300, 50_000])),
        "spike_factor": Decimal(rng.choice(["1.00", "3.00", "133.33"])),
        "high_from": rng.choice([10, 50]),
    }
