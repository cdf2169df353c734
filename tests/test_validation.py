from __future__ import annotations

import json

import pytest

from oddspend.operators.validation import DEFAULT_RULES, Rule, list_failures
from oddspend.queries.intake import validation_report
from oddspend.sources.rules import load_rules, save_rules
from tests.awkward_tables import INF, NAN, write_tables
from tests.building import START, make_df
from tests.comparing import collect_as_dict


@pytest.mark.parametrize(
    ("kind", "values", "rule_type", "parameters", "failing"),
    [
        ("double", [0.0, None, NAN], "not_null", {}, [1, 2]),
        ("string", ["a", "a", None, None, "A"], "unique", {}, [1, 3]),
        ("double", [0.0, -0.0, NAN, None], "unique", {}, [1, 3]),
        (
            "double",
            [-1.0, 0.0, 10.0, 11.0, None, NAN, INF],
            "range",
            {"min": 0, "max": 10},
            [0, 3, 6],
        ),
        ("double", [-INF, 2.5, 2.6], "range", {"max": "2.5"}, [2]),
        ("long", [2**60, 2**60 + 1], "range", {"max": str(2**60)}, [1]),
        (
            "string",
            ["a", "😀😀", "   ", None],
            "string_length",
            {"min": 2, "max": 2},
            [0, 2],
        ),
        ("string", ["2024-1-5 1:2:3", "2024-01-05", None], "datetime", None, [1, 2]),
        ("timestamp_ntz", [START, None], "datetime", {}, [1]),
        ("string", [None], "checksum", {}, []),
    ],
)
def test_each_rule_type_flags_expected_rows(
    spark, kind, values, rule_type, parameters, failing
):
    df = make_df(spark, f"row int, value {kind}", enumerate(values))
    failures_df = list_failures(df, "row", [Rule("value", rule_type, parameters)])
    assert sorted(failure.row for failure in failures_df.collect()) == failing


def test_rule_rejects_incompatible_column_type(spark):
    with pytest.raises(ValueError, match="cannot check"):
        list_failures(spark.range(1), "id", [Rule("id", "string_length", {"min": 1})])


def test_rules_round_trip_and_malformed_files_are_rejected(spark, tmp_path):
    save_rules(spark, DEFAULT_RULES, f"{tmp_path}/rules.json")
    assert load_rules(spark, f"{tmp_path}/rules.json") == list(DEFAULT_RULES)
    (tmp_path / "other.json").write_text('[{"field": "amount"}]')
    with pytest.raises(ValueError, match="not a rule list"):
        load_rules(spark, f"{tmp_path}/other.json")


def test_report_counts_all_failures_and_lists_first_ten(spark, tmp_path):
    inbox = [
        (arrival_no, START, "file", "same", None, None, None, float(arrival_no))
        for arrival_no in range(30, 0, -1)
    ]
    rules = [
        (7, "amount", "range", {"max": "5"}),
        (3, "currency", "checksum"),
        (5, "file_name", "not_null"),
        (9, "transaction_id", "unique"),
    ]
    data_dir = write_tables(tmp_path, {"txn_inbox": inbox, "validation_rules": rules})
    report_df = validation_report(spark, data_dir, f"{tmp_path}/out")
    assert collect_as_dict(
        report_df, "rule_no", "failure_count", "is_valid", "first_failures"
    ) == {
        3: (1, False, ""),
        5: (0, True, ""),
        7: (25, False, "6,7,8,9,10,11,12,13,14,15"),
        9: (29, False, "2,3,4,5,6,7,8,9,10,11"),
    }
    report_json = json.loads((tmp_path / "out" / "validation_report.json").read_text())
    assert [
        report_json[f"{prefix}_rules"] for prefix in ("total", "passed", "failed")
    ] == [4, 1, 3]
    assert report_json["results"][2]["failures"][0] == {"row": 6, "value": "6.0"}
