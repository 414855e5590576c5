"""Small source tables covering edge cases. All names, numbers and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from oddsift.sources.schemas import CLAIMS
from tests.support import write_source

EDGE_CASE_TEXTS = [
    "Plain",
    "a, b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    " padded\t",
    "\u00a0Zoë\u2003",
    "back\\",
    "NA",
    "None",
    "#1",
]
# In code-point order the emoji comes last; in UTF-16 order it would come before the ligature.
ID_SUFFIXES = ["", "a", "é", "\ufb01", "\U0001f600"]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -25.5]


def make_claim(number: int, **overrides) -> dict:
    """Build a valid claim record, then apply any field overrides."""
    loss_date = date(2024, 12, 20) + timedelta(days=number % 30)
    return {
        **dict.fromkeys(CLAIMS.names),
        "transaction_id": f"TXN{number:05d}",
        "txn_date_time": datetime(2025, 2, 1, 12),
        "customer_id": f"C{number % 17}",
        "policy_number": f"P{number}",
        "policy_eff_dt": date(2024, 11, 25),
        "loss_dt": loss_date,
        "report_dt": loss_date + timedelta(days=number % 5),
        "insurance_type": ["Motor", "Life"][number % 2],
        "premium_amount": Decimal(50 + number % 7),
        "claim_amount": Decimal(100 + number * 37 % 900),
        "state": "AA",
        "incident_state": ["AA", "BB"][number % 3 == 0],
        "postal_code": "00501",
        "ssn": "000-00-0000",
        "age": 20 + number % 40,
        "claim_status": "A",
        "incident_severity": ["Total Loss", "Minor Loss", "Major Loss"][number % 3],
        "agent_id": "AGENT1",
        **overrides,
    }


def make_agent(number: int, **overrides) -> dict:
    return {
        "agent_id": f"AGENT{number}",
        "agent_name": f"Agent {number}",
        "date_of_joining": date(2020, 1, 1),
        **overrides,
    }


def make_vendor(number: int, **overrides) -> dict:
    return {
        "vendor_id": f"VNDR{number}",
        "vendor_name": f"Vendor {number}",
        **overrides,
    }


def make_feed_record(feed_id: int, record: dict, **overrides) -> dict:
    raw = {
        name: None if value is None else str(value) for name, value in record.items()
    }
    return {
        "feed_id": feed_id,
        "received_at": datetime(2025, 3, 1) + timedelta(hours=feed_id * 7 % 50),
        **raw,
        **overrides,
    }


def write_edge_case_tables(output_dir: Path) -> Path:
    rng = Random(7)

    def make_address() -> dict:
        return {
            name: rng.choice([None, *EDGE_CASE_TEXTS])
            for name in ("address_line1", "address_line2", "city")
        }

    tables = {
        "insurance_claims": _make_claims(rng, make_address),
        "agents": [
            make_agent(
                i,
                agent_name=EDGE_CASE_TEXTS[i % 5],
                state=[None, "AA", "BB"][i % 3],
                **make_address(),
            )
            for i in range(1, 25)
        ],
        "service_vendors": [
            make_vendor(
                i, vendor_name=rng.choice(EDGE_CASE_TEXTS), state="NA", **make_address()
            )
            for i in range(1, 16)
        ],
        "claim_feed": _make_feed(rng, make_address),
        "claim_files": _make_claim_files(rng, make_address),
        "payments": _with_copies(rng, _make_payments(rng)),
        "settlements": _with_copies(rng, _make_settlements(rng)),
        "bank_transfers": _with_copies(rng, _make_transfers(rng)),
        "jurisdictions": [
            {"country_code": "XA", "risk_score": 1, "is_high_risk": False},
            {"country_code": "XB", "risk_score": 5, "is_high_risk": True},
            {"country_code": "XC", "risk_score": None, "is_high_risk": True},
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_source(output_dir, name, rows)
    pq.write_table(
        pa.Table.from_pylist(_make_orders(rng)), output_dir / "orders.parquet"
    )
    return output_dir


def _make_orders(rng: Random) -> list[dict]:
    order_dates = [
        None,
        *(datetime(2024, 2, 9) + timedelta(days=10 * step) for step in range(9)),
    ]
    return [
        {
            "o_orderkey": number,
            "o_custkey": rng.choice([None, 1, rng.randrange(60)]),
            "o_orderstatus": rng.choice([None, "F", "O"]),
            "o_totalprice": (
                rng.choice(EDGE_CASE_AMOUNTS)
                if number % 9 == 0
                else rng.lognormvariate(5, 1)
            ),
            "o_orderdate": rng.choice(order_dates),
            "o_orderpriority": rng.choice([None, "1-URGENT", "5-LOW", "5-low"]),
        }
        for number in range(300)
    ]


def _make_claims(rng: Random, make_address) -> list[dict]:
    random_claims = [
        make_claim(
            i,
            **make_address(),
            transaction_id=f"TXN{i // 5}{ID_SUFFIXES[i % 5]}",
            customer_id="HOT" if i % 3 == 0 else f"C{i // 10}{ID_SUFFIXES[i % 5]}",
            insurance_type=(
                "Alone"
                if i == 1
                else rng.choice(["Motor"] * 6 + ["motor", "Life", "Life ", "a, b"])
            ),
            premium_amount=Decimal(
                rng.choice([0, -100, 800, 4000, rng.randrange(100, 90_000)])
            )
            / 100,
            claim_amount=Decimal(
                rng.choice([0, 8200, int(rng.lognormvariate(10, 1.5))])
            )
            / 100,
            report_dt=date(2025, 1, 5)
            + timedelta(days=rng.choice([0, 1, 2, 3, 4, 5, 6, 90])),
            state=rng.choice([None, "AA", "aa", "NA", "AA ", "two\nlines"]),
            incident_state=rng.choice([None, "AA", "BB"]),
            age=rng.choice([None, -1, rng.randrange(18, 90)]),
            no_of_family_members=2,
            any_injury=rng.choice([None, 0, 1]),
            incident_hour_of_the_day=rng.choice([None, 0, 4, 5, 23, 24]),
            risk_segmentation=rng.choice([None, "L", "H", "h"]),
            claim_status=rng.choice("AAADDa"),
            incident_severity=rng.choice(
                [None, "Total Loss", "total loss", "Minor Loss"]
            ),
            agent_id="AGENT1" if i % 3 == 1 else f"AGENT{rng.randrange(0, 22)}",
            vendor_id=rng.choice([None, f"VNDR{rng.randrange(0, 14)}"]),
        )
        for i in range(300)
    ]
    duplicate_claims = [
        make_claim(1000, transaction_id=f"TXN-same-{i}", insurance_type="Constant")
        for i in range(150)
    ]
    chain_claims = [
        make_claim(
            2000 + 3 * edge + i,
            agent_id=f"R{edge // 2}",
            vendor_id=f"R{(edge + 1) // 2}",
            claim_status="D",
        )
        for edge in range(14)
        for i in range(3)
    ]
    return random_claims + duplicate_claims + chain_claims


def _make_feed(rng: Random, make_address) -> list[dict]:
    edge_case_values = {
        "transaction_id": [None, "", "txn7", "CLM1"],
        "txn_date_time": [
            "2025-02-01T12:00:00",
            "2025-02-01 24:00:00",
            "2025-02-01",
            " 2025-03-09 02:30:00 ",
        ],
        "loss_dt": [
            "2024-02-30",
            "2/29/2024",
            "12/5/2026",
            "13/1/2024",
            "2024-1-5",
            "0000-01-01",
            " ",
            "2024-01-05\n",
        ],
        "claim_amount": [
            "1,204.55",
            "NaN",
            "1e3",
            "-0.005",
            "+12.345",
            "12.",
            ".5",
            "9999999999.995",
            "١٢",
            "\t5",
        ],
        "age": ["37.0", "044", "41.5", "-3", "2147483648", "", "7."],
        "incident_hour_of_the_day": ["24", "23", "-0"],
        "insurance_type": ["motor", "Health ", ""],
        "any_injury": ["2", "01", "yes"],
        "state": ["A", "AAA", "\U0001f600\U0001f600"],
        "agent_id": [None, "AGENT999", "agent1"],
        "vendor_id": ["", "VNDR999", "VNDR1"],
    }
    edge_cases = [
        {name: value} for name, values in edge_case_values.items() for value in values
    ]
    edge_cases.append(
        {"age": "x", "loss_dt": "y", "agent_id": None, "claim_status": "?"}
    )
    txn_times = [datetime(2025, 1, 1), datetime(2025, 2, 1, 12), datetime(2025, 2, 2)]
    versions = [
        {
            "transaction_id": f"TXN{rng.choice([3, rng.randrange(40, 80)])}",
            "txn_date_time": str(rng.choice(txn_times)),
        }
        for _ in range(120)
    ]
    return [
        make_feed_record(i, make_claim(i, **make_address()), **overrides)
        for i, overrides in enumerate(edge_cases + versions)
    ]


def _make_claim_files(rng: Random, make_address) -> list[dict]:
    csv_texts = [
        "",
        "\n",
        ",".join(CLAIMS.names),
        'transaction_id,age\n\nTXN-short\n""\n \nTXN-long,5,surplus\r\n\r\n',
    ]
    for number in range(6):
        header = rng.sample([*CLAIMS.names, "note"], rng.randrange(30, 40))
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(
            [rng.choice([name, name.upper(), name.title()]) for name in header]
        )
        for i in range(rng.randrange(1, 15)):
            record = make_claim(
                i,
                **make_address(),
                age=rng.choice([None, "41.5", 30, " 044"]),
                note="long, " * 3000,
            )
            writer.writerow([record[name] for name in header])
        csv_texts.append(
            buffer.getvalue().rstrip("\r\n") if number % 2 else buffer.getvalue()
        )
    return [
        {"file_id": i, "file_name": f"{i}.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def _make_payments(rng: Random) -> list[dict]:
    # The second start time is just before a DST transition in the test session's time zone.
    start_times = [
        datetime(2024, 1, 15, 23),
        datetime(2024, 3, 10, 1),
        datetime(2024, 2, 29, 23),
        datetime(2024, 2, 10),
    ]
    rows = []
    for i in range(600):
        txn_time = rng.choice(start_times) + timedelta(
            minutes=rng.choice([0, 30, 60, 90, rng.randrange(3000)])
        )
        amount = (
            rng.choice(EDGE_CASE_AMOUNTS)
            if i % 11 == 0
            else round(rng.lognormvariate(4, 1.2), 2)
        )
        rows.append(
            {
                "transaction_id": f"PAY{i // 5}{ID_SUFFIXES[i % 5]}",
                "txn_datetime": txn_time,
                "account_id": (
                    "HOT"
                    if i % 3 == 0
                    else rng.choice([None, *(f"A{n}" for n in range(12))])
                ),
                "merchant_category": rng.choice(
                    [None, "Travel", "Grocery", "Grocery", "grocery", "ATM Withdrawal"]
                ),
                "transaction_amount": amount,
                "card_country": rng.choice([None, *["US"] * 9]),
                "merchant_country": rng.choice([None, "us", *["US"] * 12]),
                "is_synthetic_anomaly": (
                    int((amount or 0) > 300) if i % 17 else 2 - i % 2
                ),
                "posted_at": txn_time + timedelta(days=rng.choice([0, 0, 0, 9, 80])),
            }
        )
    edge_cases = [
        ("ZERO", "Flat", 0.1),
        ("ZERO", "Flat", 0.1),
        ("ZERO", "Single", -0.2),
        ("VOID", "Void", math.nan),
    ]
    for row, (account, category, amount) in zip(rows, edge_cases):
        row.update(
            account_id=account, merchant_category=category, transaction_amount=amount
        )
    return rows


def _make_settlements(rng: Random) -> list[dict]:
    rows = []
    for i in range(450):
        trade_date = date(2024, 1, 1) + timedelta(
            days=rng.choice([0, 1, 31, 212, 213, 366])
        )
        is_hot_key = i % 3 == 0
        amount = (
            rng.choice(EDGE_CASE_AMOUNTS)
            if i % 13 == 1
            else float(round(rng.lognormvariate(3, 1)))
        )
        lag_days = 1 if is_hot_key else rng.choice([None, -1, 1, 2, 5, 6])
        rows.append(
            {
                "settlement_id": f"STL{i // 5}{ID_SUFFIXES[i % 5]}",
                "fund_id": (
                    "HOT" if is_hot_key else rng.choice([None, None, "F1", "F2"])
                ),
                "instrument_type": rng.choice([None, "Bond", "Bond", "FX", "fx"]),
                "counterparty_id": "CP1",
                "counterparty_risk_rating": (
                    "Low"
                    if is_hot_key
                    else rng.choice([None, "Low", "low", "Medium", "High"])
                ),
                "trade_date": trade_date,
                "settlement_date": (
                    None if lag_days is None else trade_date + timedelta(days=lag_days)
                ),
                "settlement_amount": 20.0 if is_hot_key else amount,
                "fund_base_currency": rng.choice([None, *["USD"] * 9]),
                "settlement_currency": rng.choice([None, "usd", *["USD"] * 12]),
                "is_synthetic_anomaly": int(
                    rng.random() < (0.7 if lag_days == 6 else 0.05)
                ),
                "posted_at": datetime(2025, 1, 5) + timedelta(hours=rng.randrange(100)),
            }
        )
    return rows


def _make_transfers(rng: Random) -> list[dict]:
    return [
        {
            "transfer_id": f"TRF{i // 5}{ID_SUFFIXES[i % 5]}",
            "txn_datetime": datetime(2024, 3, 1, 2, 30)
            + timedelta(hours=12 * rng.randrange(40), seconds=-(i % 2)),
            "account_id": rng.choice([None, "HOT", "HOT", "B1", "B2", "B3"]),
            "account_opened_dt": rng.choice(
                [None, date(2020, 1, 1), date(2024, 3, 12)]
            ),
            "customer_risk_rating": rng.choice([None, "Low", "PEP", "pep"]),
            "transaction_type": rng.choice([None, "wire", "cash"]),
            "transaction_amount": rng.choice(
                [
                    rng.choice(EDGE_CASE_AMOUNTS),
                    7999.99,
                    8000.0,
                    9000.5,
                    10000.0,
                    10000.01,
                ]
            ),
            "counterparty_country": rng.choice([None, "XA", "XA", "XB", "XC", "xb"]),
            "posted_at": datetime(2024, 4, 1) + timedelta(hours=rng.randrange(100)),
        }
        for i in range(300)
    ]


def _with_copies(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, 30) + [rows[10]] * (len(rows) // 2)
