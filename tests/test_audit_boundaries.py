"""Boundary tests for each audit threshold, with hand-calculated expected results."""

from spendlake.operators.anomalies import find_double_counted_events
from spendlake.operators.feeds import find_feed_outages
from spendlake.operators.redeliveries import find_overlapping_files
from tests.support import make_events_df, make_df, make_raw_df, parse_utc, values


def test_feed_outage_requires_gap_over_24_hours(spark):
    times = [
        parse_utc(f"2026-04-{time}")
        for time in (
            "01T06:00",
            "02T06:00",
            "03T06:00:00.000001",
            "03T18:00",
            "04T18:00",
        )
    ]
    notifications = [(file_id, "oak", time) for file_id, time in enumerate(times)]
    notifications = make_df(
        spark, notifications, "file_id bigint, feed string, received_at timestamp"
    )
    raw_df = make_raw_df(
        spark,
        *({"file_id": file_id} for file_id in (0, 1, 2, 2, 4)),
        {"file_id": 3, "cost": -1},
    )
    assert values(
        find_feed_outages(raw_df, notifications),
        "silent_from",
        "silent_until",
        "backlog_rows",
    ) == [
        (times[1], times[2], 2),
        (times[2], times[4], 1),
    ]


def test_duplicate_chain_includes_gap_of_exactly_10_seconds(spark):
    seconds = ("00", "10", "20", "30.000001")
    duplicates_df = find_double_counted_events(
        make_events_df(
            spark,
            *({"event_timestamp": f"2026-03-02T10:00:{second}"} for second in seconds),
        )
    )
    assert values(duplicates_df, "event_id", "first_event_id", "delay_seconds") == [
        ("s2", "s1", 10),
        ("s3", "s1", 20),
    ]


def test_file_overlap_requires_at_least_5_shared_ids(spark):
    ids_by_file = {1: "abcdefghij", 2: "abcdexyz", 3: "aabbghh"}
    raw_df = make_raw_df(
        spark,
        *(
            {"file_id": file_id, "event_id": event_id}
            for file_id in ids_by_file
            for event_id in ids_by_file[file_id]
        ),
    )
    assert values(
        find_overlapping_files(raw_df),
        "file_id",
        "other_file_id",
        "shared_ids",
        "containment",
    ) == [(1, 2, 5, 5 / 8)]
