from __future__ import annotations

import json

from oddspend.cli import main


def test_validate_checks_raw_csv_values(spark, tmp_path):
    # Synthetic records with deliberately invalid dates and amounts.
    records = [
        "1,2025,abc",
        '2,2025-01-03T09:05,"2,000,000"',
        "3,junk,-1",
        "4,2025-01-03 09:05:00,NaN",
    ]
    (tmp_path / "rows.csv").write_text("\n".join(["row,date,amount", *records]))
    main(
        f"validate --input {tmp_path}/rows.csv --format csv --row-id row --output {tmp_path}".split()
    )
    results = json.loads((tmp_path / "validation_report.json").read_text())["results"]
    failures = {
        result["field"]: [failure["value"] for failure in result["failures"]]
        for result in results
    }
    assert failures["amount"] == ["abc", "2,000,000", "-1"]
    assert failures["txn_date"] == ["2025", "2025-01-03T09:05", "junk"]
