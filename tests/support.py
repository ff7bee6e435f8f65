"""Helpers for building small test inputs and comparing results. All test events are synthetic."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendlake.scaling.groups import MIN_HOT_ROWS_SETTING
from spendlake.schema import (
    EVENT_FIELDS,
    METRICS,
    STORED_EVENTS_SCHEMA,
    create_empty_df,
)

HEADER = ",".join(EVENT_FIELDS)
TABLES = (
    "raw_events",
    "stored_events",
    "export_lines",
    "deliveries",
    "lookup_requests",
)
TABLES += ("published_events", "legacy_events", "legacy_uploads")

# Force small inputs through the large-scale code paths: many tasks, no automatic broadcast joins, hot key splitting.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_HOT_ROWS_SETTING: "5",
}

RAW_SCHEMA = ", ".join(
    [
        "arrival_id bigint, batch_no int, file_id bigint",
        *(f"{name} string" for name in (*EVENT_FIELDS, "landing_path")),
    ]
)

_DEFAULT_EVENT_VALUES = {
    "entity_id": "spring",
    "source": "search",
    "event_type": "view",
    "country": "NO",
    "impressions": 100,
    "clicks": 10,
    "cost": 20,
    "event_timestamp": "2026-03-02T10:00:00",
}


class ShuffleMetrics(NamedTuple):
    rows: int
    size: int


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_raw_df(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build raw events in arrival order. Each row gets a unique ID and valid defaults unless overridden."""
    records = []
    for index, row in enumerate(rows, start=1):
        record = {
            "arrival_id": index,
            "batch_no": 1,
            "file_id": 1,
            "event_id": f"r{index}",
            **_DEFAULT_EVENT_VALUES,
            **row,
        }
        string_fields = {
            name: str(record[name]) for name in EVENT_FIELDS if record[name] is not None
        }
        records.append(record | string_fields)
    return make_df(spark, records, RAW_SCHEMA)


def make_events_df(spark: SparkSession, *rows: Mapping[str, object]) -> DataFrame:
    """Build stored events. Each row gets a unique ID and default values unless overridden."""
    records = []
    for index, row in enumerate(rows, start=1):
        record = {"event_id": f"s{index}", **_DEFAULT_EVENT_VALUES, **row}
        metrics = {name: float(record[name]) for name in METRICS}
        records.append(
            record
            | metrics
            | {"event_timestamp": parse_utc(str(record["event_timestamp"]))}
        )
    return make_df(spark, records, STORED_EVENTS_SCHEMA)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dictionaries, using Arrow to avoid running Python tasks."""
    arrow_schema = create_empty_df(spark, schema).toArrow().schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, optionally sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted ascending with nulls last."""
    return [
        tuple(record.values())
        for record in collect_records(df.select(*columns), *columns)
    ]


def snapshot_files(root: Path | str) -> dict[str, bytes]:
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in Path(root).rglob("*")
        if file.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every action run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    first_id = get_last_execution_id() + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    plans += [
        status_store.execution(i).get().physicalPlanDescription()
        for i in range(first_id, get_last_execution_id() + 1)
    ]


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[list[ShuffleMetrics]]:
    """Capture shuffle write metrics for each stage run in the block. The yielded list is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = []

    def run_marker_stage() -> int:
        job_group = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group))).stageIds
        )

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.append(
                ShuffleMetrics(stage.shuffleWriteRecords(), stage.shuffleWriteBytes())
            )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str, **arrow_tables: pa.Table) -> pa.Table:
    """Run an in-process DuckDB query against the tables in `data_dir` and the given Arrow tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        for name, table in arrow_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, in_order: bool = False
) -> None:
    """Assert that columns, types and rows match. Floats use a tolerance because summation order can differ."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    if not in_order:
        sort_fields = sorted(
            expected.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], field.name
