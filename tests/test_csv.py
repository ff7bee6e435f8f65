"""Tests for reading export files and writing CSV. Edge-case and malformed inputs are synthetic."""

import gzip
import random
import re

import pytest

from spendlake.errors import BrokenExport, MissingColumns, ValidationError
from spendlake.jobs.csv_ingest import (
    ingest_csv,
    get_rejected_exports_path,
    validate_csv,
)
from spendlake.operators.exports import normalize_column_name, header_name, read_headers
from spendlake.sources.csv_files import read_csv, write_csv
from spendlake.sources.export_archive import rejoin_volumes, restore_exports
from spendlake.sources.export_files import read_records
from tests.support import (
    HEADER,
    executed_plans,
    snapshot_files,
    make_df,
    settings,
    values,
)

CSV_ROW_SUFFIX = "spring,search,view,NO,100,10,20,2026-03-02"


def write_landing_files(tmp_path, **files: str) -> str:
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir(parents=True)
    for name, text in files.items():
        (landing_dir / f"{name}.csv").write_bytes(text.encode())
    return str(landing_dir)


def test_reads_compressed_exports(spark, tmp_path, paths):
    source = tmp_path / "export.csv.gz"
    source.write_bytes(gzip.compress(f"{HEADER}\na,{CSV_ROW_SUFFIX}\n".encode()))
    assert ingest_csv(spark, str(source), paths).records_written == 1


def test_strict_headers_fail_batch_before_any_write(spark, tmp_path, paths):
    source = write_landing_files(
        tmp_path,
        good=f"{HEADER}\na,{CSV_ROW_SUFFIX}\n",
        lacking=HEADER.replace(",cost", ""),
    )
    with pytest.raises(MissingColumns, match=r"\['cost'\]"):
        ingest_csv(spark, source, paths, strict_headers=True)
    with pytest.raises(MissingColumns):
        ingest_csv(spark, f"{source}/lacking.csv", paths)
    assert not snapshot_files(tmp_path / "lake")


def test_empty_and_truncated_files_are_rejected_and_reported_by_name(
    spark, tmp_path, paths
):
    truncated_csv = (
        f'{HEADER}\nb,{CSV_ROW_SUFFIX}\n"c,{CSV_ROW_SUFFIX}\n'
        + f"d,{CSV_ROW_SUFFIX}\n" * 50
    )
    source = write_landing_files(
        tmp_path,
        good=f"{HEADER}\na,{CSV_ROW_SUFFIX}\na,{CSV_ROW_SUFFIX}\n,{CSV_ROW_SUFFIX}\n",
        empty="",
        cut=truncated_csv,
    )
    assert (
        ingest_csv(spark, source, paths, ledger=str(tmp_path / "ledger")).records_read
        == 3
    )
    rejected_exports = values(
        read_csv(spark, get_rejected_exports_path(paths)),
        "export_id",
        "status",
        "missing_columns",
    )
    assert [
        (file.rpartition("/")[2], *details) for file, *details in rejected_exports
    ] == [
        ("cut.csv", "unclosed_quote", None),
        ("empty.csv", "empty", ",".join(sorted(HEADER.split(",")))),
    ]
    ledger_df = spark.read.parquet(str(tmp_path / "ledger")).drop("export_id")
    assert values(ledger_df, *ledger_df.columns) == [
        ("empty", 0, 0, 0, 0),
        ("ingested", 3, 1, 1, 1),
        ("unclosed_quote", 0, 0, 0, 0),
    ]

    published_files = snapshot_files(tmp_path / "lake")
    for name in ("cut.csv", "empty.csv"):
        with pytest.raises(BrokenExport, match=name):
            validate_csv(spark, f"{source}/{name}")
        with pytest.raises(BrokenExport, match=name):
            ingest_csv(spark, f"{source}/{name}", paths)
    assert snapshot_files(tmp_path / "lake") == published_files


def test_detects_unclosed_quote_in_large_file_without_buffering_remaining_lines(
    spark, tmp_path
):
    source = write_landing_files(
        tmp_path,
        cut=f'{HEADER}\n"two\nlines",{CSV_ROW_SUFFIX}\n"open,{CSV_ROW_SUFFIX}\n'
        + f"d,{CSV_ROW_SUFFIX}\n" * 50,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records_df = read_records(spark, source, whole_file_bytes=0)
    assert values(records_df, "line_no", "line_text")[1:] == [
        (2, f'"two\nlines",{CSV_ROW_SUFFIX}'),
        (3, f'"open,{CSV_ROW_SUFFIX}'),
    ]
    assert values(read_headers(records_df), "status") == [("unclosed_quote",)]


def test_normalized_column_names_are_case_insensitively_unique_and_reversible():
    rng = random.Random(0)
    headers = {
        "".join(rng.choices("aAkK\u212a^_(f)ßẞσςΣİ", k=rng.randint(1, 4)))
        for _ in range(20_000)
    }
    assert len({normalize_column_name(header).lower() for header in headers}) == len(
        headers
    )
    assert all(
        header_name(normalize_column_name(header)) == header for header in headers
    )


def test_ingest_scans_files_once_and_prunes_table_scan_to_event_id(
    spark, tmp_path, paths
):
    ingest_csv(
        spark,
        write_landing_files(tmp_path / "first", a=f"{HEADER}\na,{CSV_ROW_SUFFIX}\n"),
        paths,
    )
    with executed_plans(spark) as plans:
        ingest_csv(
            spark,
            write_landing_files(tmp_path, b=f"{HEADER}\nb,{CSV_ROW_SUFFIX}\n"),
            paths,
        )
    assert sum("Scan text" in plan for plan in plans) == 1
    table_scan_pattern = (
        rf"\[file:{re.escape(paths.table)}\]\n(?:P.*\n)*ReadSchema: (.*)"
    )
    assert [
        schema for plan in plans for schema in set(re.findall(table_scan_pattern, plan))
    ] == ["struct<event_id:string>"]


def test_strict_validation_raises_on_invalid_rows(spark, tmp_path):
    source = write_landing_files(
        tmp_path,
        good=f"{HEADER}\na,{CSV_ROW_SUFFIX}\n",
        bad=f"{HEADER}\n,{CSV_ROW_SUFFIX}\n",
    )
    validate_csv(spark, f"{source}/good.csv")
    with pytest.raises(ValidationError, match="event_id must be present"):
        validate_csv(spark, source)


@pytest.mark.parametrize("block_bytes", [61, 1_000])
def test_block_read_matches_whole_file_read(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    fields = [
        "a",
        "",
        '5" disk',
        '"x"',
        '""',
        '"\n"',
        '"a\n\nb"',
        '",\n,"',
        '"""\n"""',
        '"\n""\n"',
        '"é' + "\nlong" * 40 + '"',
    ]
    records = [",".join(rng.choices(fields, k=rng.randint(1, 4))) for _ in range(150)]
    single_line_records = [record for record in records if "\n" not in record] * 3
    source = write_landing_files(
        tmp_path,
        tangled="\ufeff" + "\n".join([*records, ""]),
        plain="\r\n".join([*single_line_records, ""]),
    )
    expected = sorted(
        [*enumerate(records, start=1), *enumerate(single_line_records, start=1)]
    )
    assert values(read_records(spark, source), "line_no", "line_text") == expected
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        assert (
            values(
                read_records(spark, source, whole_file_bytes=0), "line_no", "line_text"
            )
            == expected
        )


def test_large_export_is_restored_in_volumes_and_rejoined_on_read(spark, tmp_path):
    lines = [(-4, 10 + i, f"line {i}") for i in range(25)] + [(3, 1, "only a header")]
    restore_dir = tmp_path / "restored"
    restore_exports(
        make_df(spark, lines, "export_id bigint, line_no bigint, line_text string"),
        str(restore_dir),
        records_per_volume=2,
    )
    assert len(list(restore_dir.glob("export_id=-4/volume=*"))) == 13
    restored = values(
        rejoin_volumes(read_records(spark, str(restore_dir))),
        "export_id",
        "line_no",
        "line_text",
    )
    assert [(export_id, text) for export_id, _, text in restored] == [
        (export_id, text) for export_id, _, text in lines
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*' ,"\\\n\r\t#;\x00\x1f\ufeff\u2028', "NA", "é", "😀", "a", '""']
    rows = [
        (i, *("".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(2)))
        for i in range(5_000)
    ]
    rows += [(5_000, None, "x" * 2_000_000)]
    input_df = make_df(spark, rows, "number int, middle string, last string")
    write_csv(input_df, str(tmp_path / "out"))
    assert (
        values(
            read_csv(spark, str(tmp_path / "out"), input_df.schema), *input_df.columns
        )
        == rows
    )
