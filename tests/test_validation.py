"""Test rejection reasons and strict validation using synthetic invalid values."""

import random

import pytest

from spendlake.errors import MissingColumns, ValidationError
from spendlake.operators.validation import (
    flag_valid_rows,
    tag_rejections,
    valid_rows,
    validate,
)
from spendlake.plans.statements import prepend_shared_ctes
from tests.support import assert_same_rows, make_events_df, make_raw_df, run_sql, values


def test_all_rejection_reasons_are_listed_in_order(spark):
    cases = [
        ({}, ""),
        (
            {
                "entity_id": None,
                "source": "NA",
                "impressions": 1.5,
                "clicks": 0,
                "cost": 3,
            },
            "",
        ),
        ({"event_id": "\t"}, "missing event_id"),
        ({"event_id": "NA"}, "missing event_id"),
        (
            {"impressions": -1, "clicks": 0},
            "invalid impressions; clicks greater than impressions",
        ),
        ({"impressions": "many"}, "invalid impressions"),
        ({"clicks": 101}, "clicks greater than impressions"),
        (
            {
                "event_id": None,
                "impressions": -2,
                "clicks": -1,
                "cost": "inf",
                "event_timestamp": "soon",
            },
            "missing event_id; invalid impressions; invalid clicks; invalid cost; "
            "clicks greater than impressions; invalid event_timestamp",
        ),
    ]
    raw_df = make_raw_df(spark, *(row for row, _ in cases))
    expected_reasons = list(enumerate((reason for _, reason in cases), start=1))
    assert (
        values(tag_rejections(raw_df), "arrival_id", "rejection_reason")
        == expected_reasons
    )
    assert values(flag_valid_rows(raw_df), "arrival_id", "is_valid") == [
        (arrival_id, not reason) for arrival_id, reason in expected_reasons
    ]
    assert values(valid_rows(raw_df), "arrival_id", "source", "impressions") == [
        (1, "search", 100),
        (2, None, 1.5),
    ]


def test_fuzzed_field_parsing_matches_reference_sql(spark, data_dir):
    rng = random.Random(0)
    numbers = ["10", "10.25", "+5", ".5", "1E3", "-2.5e-1"]
    timestamps = [
        "2026-04-13T09:05:59.25Z",
        "2026-02-28 23:59-05:30",
        "20261231 10:00",
        "2026/4/13",
        "12/11/2026 01:02:03",
    ]
    timestamps += ["Apr 30, 2026", "3 may 2026 00:00", "2026-04-13"]

    def fuzz_value(samples: list[str]) -> str:
        text = rng.choice(samples)
        position = rng.randrange(len(text) + 1)
        return (
            text[:position]
            + rng.choice([*"0123 -+:./,TZedx\t\n", ""])
            + text[position + rng.randrange(2) :]
        )

    raw_df = make_raw_df(
        spark,
        *(
            {"cost": fuzz_value(numbers), "event_timestamp": fuzz_value(timestamps)}
            for _ in range(20_000)
        ),
    )
    columns = ["arrival_id", "cost", "event_timestamp", "is_valid"]
    sql = prepend_shared_ctes(["checking"], f"SELECT {', '.join(columns)} FROM checked")
    expected = run_sql(
        data_dir, sql, unchecked=raw_df.selectExpr("*", "false AS malformed").toArrow()
    )
    assert_same_rows(flag_valid_rows(raw_df).select(columns).toArrow(), expected)


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"event_id": " "}, "event_id must be present"),
        ({"impressions": None}, "impressions must be numeric"),
        ({"impressions": -1}, "impressions must be >= 0"),
        ({"clicks": "1d"}, "clicks must be numeric"),
        ({"clicks": -1}, "clicks must be >= 0"),
        ({"cost": "NaN"}, "cost must be numeric"),
        ({"cost": -0.01}, "cost must be >= 0"),
        ({"clicks": 101}, "clicks must be <= impressions"),
        ({}, "event_timestamp must be parseable"),
    ],
)
def test_error_precedence_follows_rule_order_not_row_order(spark, fault, message):
    with pytest.raises(ValidationError, match=f"^{message}$"):
        validate(make_raw_df(spark, {"event_timestamp": "soon"}, {}, fault))


def test_validate_accepts_duplicate_ids_typed_columns_and_empty_input(spark):
    validate(
        make_raw_df(spark, {"event_id": "a"}, {"event_id": "a", "entity_id": None})
    )
    validate(make_events_df(spark, {"cost": 1e-7}))
    validate(make_raw_df(spark))


def test_missing_columns_are_sorted_and_case_sensitive(spark):
    raw_df = make_raw_df(spark, {}).drop("source").withColumnRenamed("cost", "Cost")
    with pytest.raises(MissingColumns) as exc_info:
        validate(raw_df)
    assert str(exc_info.value) == "Missing required columns: ['cost', 'source']"
