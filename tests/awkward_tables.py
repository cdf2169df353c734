"""Small tables full of awkward rows. Everything in them, account data included, is made up for the tests.

One customer, one text, one vector, one alert and one model each own about a third of their table.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddspend.operators.privacy import SENSITIVE_COLUMNS
from oddspend.operators.run_metrics import COUNTERS, GAUGES, TIMINGS
from oddspend.sources import schemas

NAN, INF = float("nan"), float("inf")
DIMENSION = 384

SCHEMAS = {
    "txn_history": schemas.TRANSACTIONS,
    "txn_inbox": schemas.INBOX,
    "txn_csv_files": "file_name string, content string",
    "txn_vectors": "transaction_id string, embedding array<float>",
    "inbox_vectors": schemas.INBOX_VECTORS,
    "embeddings": "vec_id long, embedding array<float>",
    "alert_log": schemas.ALERT_LOG,
    "alert_updates": schemas.ALERT_UPDATES,
    "account_records": ", ".join(
        f"{name} string" for name in ("customer_id", *SENSITIVE_COLUMNS)
    ),
    "run_metrics": ", ".join(
        ["run_id long", "recorded_at timestamp_ntz"]
        + [f"{name} double" for name in (*TIMINGS, *GAUGES)]
        + [f"{name} long" for name in COUNTERS]
    ),
    "model_registrations": schemas.MODEL_REGISTRATIONS,
    "validation_rules": """
        rule_no long, field string, rule_type string, parameters map<string, string>, description string""",
    "stop_words": "word string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "null",
    "42",
    "CAFÉ Straße İstanbul",
    "支付 😀",
    'say "hi", \\ then\r\nleave\t',
    "I cannot pay, gonna wanna2 gimmetwo",
    "the to of",
    "long " * 300 + "tail",
]
EDGE_CASE_AMOUNTS = [None, NAN, INF, -INF, 0.0, -12.5, 0.01, 1.0, 1e6, 2e9]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-01-03T09:05:00",
    "2025-1-3 9:5:0",
    "2025-01-03 24:00:00",
    "3 Jan",
]
STATUSES = ["new", "investigating", "resolved", "false_positive"] * 3 + [
    None,
    " new",
    "Resolved",
]

_WORDS = "bakery fuel hotel kiosk north south lunch ticket repair the".split()
# Clocks in New York, the zone of the tight test session, skip this hour.
_DST_GAP_START = datetime(2024, 3, 10, 2)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows, and every other table empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    maker = _RowGenerator(seed)
    history, inbox = maker.history(), maker.inbox()
    log = maker.alert_log(history)
    return {
        "txn_history": maker.with_copies(history),
        "txn_inbox": inbox,
        "txn_csv_files": [
            (
                "one.csv",
                "transaction_id,customer_id,merchant_id,date,amount,description\nT,C,M,,1,x",
            )
        ],
        "txn_vectors": maker.with_copies(
            [(f"T{number:03d}", maker.vector()) for number in range(0, 480, 3)]
        ),
        "inbox_vectors": [(row[0], row[3], maker.vector()) for row in inbox[::5]],
        "embeddings": [
            (number, (vector := maker.vector()) and vector[:5]) for number in range(90)
        ],
        "alert_log": log,
        "alert_updates": maker.with_copies(maker.alert_updates(log)),
        "account_records": [
            (f"C{number}", *maker.choices(EDGE_CASE_TEXTS, k=5)) for number in range(20)
        ],
        "run_metrics": maker.with_copies(maker.run_metrics()),
        "model_registrations": maker.model_registrations(),
        "validation_rules": [
            (1, "amount", "range", {"max": "99.5"}, None),
            (2, "absent", "not_null", None, ""),
        ],
        "stop_words": [(word,) for word in ("the", "to", "of", "i", "not")],
    }


class _RowGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.noise = np.random.default_rng(seed)
        self.directions = self.noise.standard_normal((6, DIMENSION)) / DIMENSION**0.5

    def sometimes(self, odd: list, usual, share: float = 0.1):
        return self.choice(odd) if self.random() < share else usual

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30
        return self.sample(rows, len(rows))

    def payment(self, number: int, transaction_id: str | None, paid_at) -> tuple:
        customer = (
            "HOT"
            if number % 3 == 0
            else self.sometimes([None, "", f"ONCE{number}"], f"C{self.randrange(25)}")
        )
        amount = (
            19.99
            if customer == "C1"
            else self.sometimes(EDGE_CASE_AMOUNTS, round(self.uniform(1, 300), 2))
        )
        text = self.sometimes(
            ["Corner bakery #7"],
            " ".join(self.choices(_WORDS, k=self.randint(1, 4))),
            1 / 3,
        )
        merchant = self.sometimes([None, ""], f"M{self.randrange(12)}")
        category = self.sometimes(
            [None, "", " dining"], self.choice(["Dining", "Pantry", "Leisure"])
        )
        label = self.sometimes([None, True], False, 0.3)
        return (
            transaction_id,
            customer,
            merchant,
            paid_at,
            amount,
            self.sometimes(EDGE_CASE_TEXTS, text),
            category,
            label,
        )

    def history(self) -> list[tuple]:
        def paid_at(number: int) -> datetime | None:
            if number % 3 == 0:
                return _DST_GAP_START + timedelta(minutes=5 * self.randrange(15))
            anytime = datetime(2024, 1, 1) + timedelta(days=self.uniform(0, 200))
            return self.sometimes(
                [None, datetime(2024, 5, 5), datetime(1969, 12, 31, 23, 59, 59, 5)],
                anytime,
            )

        return [
            self.payment(number, f"T{number:03d}", paid_at(number))
            for number in range(450)
        ]

    def inbox(self) -> list[tuple]:
        rows = []
        for number in range(480):
            received = datetime(2025, 1, 3, 10) + timedelta(
                minutes=number * 2 + self.randrange(-3, 3)
            )
            received += timedelta(days=3) * (number > 440)
            paid = received - timedelta(hours=self.choice([-1, 0, 1, 5, 24, 25]))
            if number % 3 == 0:
                paid = datetime(2025, 1, 3, 8) + timedelta(
                    minutes=5 * self.randrange(14)
                )
            transaction_id = self.sometimes(
                [None, "T000", "T001", f"N{self.randrange(480)}"], f"N{number}"
            )
            payment = self.payment(
                number, transaction_id, self.sometimes(EDGE_CASE_DATES, str(paid), 0.05)
            )
            rows.append((number * 7, received, f"day{number // 100}.csv", *payment))
        return rows

    def vector(self) -> list | None:
        """A copy of one vector, a member of a tight group, a link of a long chain, a loner, or a faulty one."""
        hot, *groups, east, north = self.directions
        blur = self.noise.standard_normal(DIMENSION) / DIMENSION**0.5
        angle = self.uniform(0, 5)
        chained = np.cos(angle) * east + np.sin(angle) * north + 0.55 * blur
        usual = self.choice(
            [hot, hot, self.choice(groups) + 0.2 * blur, chained, chained, blur]
        )
        usual = (np.round(usual * 256) / 256).tolist()
        odd = [
            None,
            [],
            usual[:7],
            [0.0] * DIMENSION,
            [-0.0] * DIMENSION,
            [x * 64 for x in usual],
        ]
        return self.sometimes(
            odd + [[bad, *usual[1:]] for bad in (None, NAN, -INF)], usual, 0.15
        )

    def alert_log(self, history: list[tuple]) -> list[tuple]:
        rows = []
        for number in range(150):
            transaction_id, customer, merchant, _, amount, text, *_ = self.choice(
                history
            )
            raised = self.sometimes(
                [datetime(2024, 12, 18)],
                datetime(2024, 3, 1) + timedelta(days=number * 2),
                0.5,
            )
            neighbors = [
                self.sometimes(["T000", "gone", None], self.choice(history)[0], 0.5)
                for _ in range(4)
            ]
            distance = self.sometimes([None, NAN, 0.5], self.random(), 0.3)
            evidence = self.sometimes(
                [None, (None, None, None), ([], [], 0.0)],
                (neighbors, [0.1] * 4, distance),
                0.2,
            )
            notes = self.choice(
                [
                    None,
                    [],
                    [(raised, "seen")],
                    [(raised, "seen"), (raised, self.choice(EDGE_CASE_TEXTS))],
                ]
            )
            score = self.sometimes([None, NAN, 0.8], self.uniform(0.6, 1), 0.2)
            verdict = (
                score,
                "odd",
                self.choice(STATUSES),
                evidence,
                self.choice([None, raised]),
                notes,
            )
            alert_id = f"A{self.randrange(110)}" if number else "A0"
            rows.append(
                (
                    number * 3,
                    alert_id,
                    raised,
                    transaction_id,
                    customer,
                    amount,
                    merchant,
                    text,
                    *verdict,
                )
            )
        return rows

    def alert_updates(self, log: list[tuple]) -> list[tuple]:
        return [
            (
                number * 2,
                (
                    "A0"
                    if number % 3 == 0
                    else self.sometimes(["nobody"], self.choice(log)[1])
                ),
                self.choice(STATUSES),
                self.sometimes(EDGE_CASE_TEXTS, f"note {number}", 0.5),
                datetime(2025, 1, 1) + timedelta(hours=self.randrange(30)),
            )
            for number in range(200)
        ]

    def run_metrics(self) -> list[tuple]:
        return [
            (
                number,
                datetime(2024, 1, 1),
                None,
                *self.choices(EDGE_CASE_AMOUNTS, k=6),
                *self.choices([None, 0, 5], k=3),
            )
            for number in range(40)
        ]

    def model_registrations(self) -> list[tuple]:
        rows = []
        for number in range(120):
            names = self.sample(
                ["f1_score", "pr_auc", "execution_time"], self.randrange(4)
            )
            metrics = self.sometimes(
                [None],
                {name: self.choice([None, NAN, 0.1, 0.5, 0.9]) for name in names},
            )
            model = (
                "hot"
                if number % 3 == 0
                else self.sometimes(["vector_forest"], f"model {self.randrange(30)}")
            )
            created = datetime(2024, 1, 1 + self.randrange(9))
            rows.append(
                (
                    number * 5,
                    model,
                    "anomaly_detection",
                    created,
                    metrics,
                    None,
                    f"models/{number}",
                    None,
                )
            )
        return rows
