"""Tests for CSV ingestion. All CSV content, including the malformed records, is synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime

import pandas as pd

from oddspend.queries.intake import ingest_csv_files
from oddspend.session import clone_session
from oddspend.sources.csv_uploads import REQUIRED_FIELDS, land_uploads
from oddspend.streaming.intake import CsvIngestionJob
from tests.awkward_tables import write_tables
from tests.building import make_df
from tests.sessions import TIGHT_LIMITS

HEADER = (
    "transaction_id,customer_id,merchant_id,date,amount,description,category,is_fraud"
)
VALID_RECORD = "T1,C,M,2025-1-3 9:5:0,-1.50,tea,Dining,True"


def parse_typed_fields(raw_fields: dict[str, str]) -> tuple:
    parsers = {
        "date": lambda text: datetime.strptime(
            re.fullmatch(r"\S+ \S+", text)[0], "%Y-%m-%d %H:%M:%S"
        ),
        "amount": lambda text: float(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)[0]),
        "is_fraud": lambda text: {"True": True, "False": False}[text],
    }
    return tuple(
        parsers.get(name, str)(raw_fields[name]) if raw_fields.get(name) else None
        for name in HEADER.split(",")
    )


def reference_parse_uploads(uploads) -> Counter:
    """Parse the uploads with Python's csv module and return the expected rows as a multiset."""
    rows = Counter()
    for file_name, content in uploads:
        header, *records = [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ] or [[]]
        for record in records:
            try:
                outcome, fields = "ok", parse_typed_fields(
                    dict(zip(header, record, strict=True))
                )
            except (ValueError, TypeError, KeyError):
                outcome, fields = "malformed", (None,) * 8
            if not set(REQUIRED_FIELDS) <= set(header):
                outcome, fields = "missing_column", (None,) * 8
            rows[(file_name, outcome, *fields)] += 1
    return rows


def test_sample_uploads_match_python_csv_reader(spark, medium_tables):
    uploads = pd.read_parquet(f"{medium_tables}/txn_csv_files.parquet")[
        ["file_name", "content"]
    ]
    assert Counter(
        ingest_csv_files(spark, medium_tables).collect()
    ) == reference_parse_uploads(uploads.to_numpy())


def test_edge_case_uploads_match_python_csv_reader_across_file_splits(spark, tmp_path):
    quoted = 'T2,C,M,,,"one\n\n""two"",\r\n",,'
    malformed = [
        "T,C",
        f"{VALID_RECORD},extra",
        HEADER,
        VALID_RECORD.replace("-1.50", "1e3"),
        VALID_RECORD.replace("True", "yes"),
        " ",
    ]
    uploads = [
        ("plain.csv", f"{HEADER}\n{VALID_RECORD}\n{VALID_RECORD}"),
        ("a b/ü+%=:.csv", f"\r\n{HEADER}\r\n\r\n{quoted}\r\n,,,,,,,\r\n"),
        (
            "_reordered",
            "extra,description,amount,date,merchant_id,customer_id,transaction_id\nx, a ,1,,M,C,T\n",
        ),
        (".lacking", "transaction_id,amount\nT,1\nT\n"),
        ("", f"{HEADER}\n{VALID_RECORD}"),
        ("long" * 100, f"{HEADER}\n{VALID_RECORD}"),
        ("header.csv", HEADER),
        ("empty.csv", ""),
        (
            "long.csv",
            "\n".join(
                [
                    HEADER,
                    *[
                        quoted,
                        *malformed,
                        VALID_RECORD.replace("tea", '5" nail'),
                        VALID_RECORD,
                    ]
                    * 40,
                ]
            ),
        ),
    ]
    session = clone_session(
        spark, TIGHT_LIMITS | {"spark.sql.files.maxPartitionBytes": 2_000}
    )
    actual_df = ingest_csv_files(
        session, write_tables(tmp_path, {"txn_csv_files": uploads})
    )
    assert Counter(actual_df.collect()) == reference_parse_uploads(uploads)


def test_random_quotes_commas_and_line_breaks_round_trip(spark, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()

    def make_field() -> str:
        return "".join(
            rng.choices(['"', ",", "\n", "\r\n", "\\", "a"], k=rng.randrange(5))
        )

    csv.writer(buffer).writerows(
        [
            make_field(),
            make_field(),
            make_field(),
            "",
            "1",
            make_field(),
            make_field(),
            "",
        ]
        for _ in range(3_000)
    )
    uploads = [("mixed.csv", f"{HEADER}\n{buffer.getvalue()}")]
    actual_df = ingest_csv_files(
        spark, write_tables(tmp_path, {"txn_csv_files": uploads})
    )
    assert Counter(actual_df.collect()) == reference_parse_uploads(uploads)


def test_ingestion_is_idempotent(spark, folder):
    uploads = [
        ("first.csv", f"{HEADER}\n{VALID_RECORD}\nbroken"),
        ("second.csv", f"{HEADER}\n{VALID_RECORD}"),
    ]
    for batch in (uploads[:1], uploads, uploads):
        land_uploads(
            make_df(spark, "file_name string, content string", batch),
            f"{folder}/landing",
        )
        job = CsvIngestionJob(spark, folder)
        job.catch_up(f"{folder}/landing")
    assert sorted(row.file_name for row in job.transactions.read().collect()) == [
        "first.csv",
        "second.csv",
    ]
    assert job.quarantine.read().collect() == [("first.csv", "malformed", "broken")]


def test_unclosed_quote_yields_one_malformed_record_quarantined_line_by_line(
    spark, folder
):
    lines = ['T2,"never closed', *[VALID_RECORD] * 3]
    uploads = [("open.csv", "\n".join([HEADER, VALID_RECORD, *lines]))]
    land_uploads(
        make_df(spark, "file_name string, content string", uploads), f"{folder}/landing"
    )
    job = CsvIngestionJob(spark, folder)
    job.catch_up(f"{folder}/landing")
    assert sorted(row.outcome for row in job.outcomes().collect()) == [
        "malformed",
        "ok",
    ]
    assert sorted(row.record for row in job.quarantine.read().collect()) == sorted(
        lines
    )
