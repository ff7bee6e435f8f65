"""Restore archived exports, stored one record per row, as CSV files in a landing directory.

Each export is written to ``export_id=<id>/volume=0/<file>``. A single task writes each file, so exports with
over a million records are split into multiple volumes, each a CSV file with the export's header.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, shiftleft

from spendlake.functions.numbers import floor_divide
from spendlake.operators.exports import extract_header_records
from spendlake.scaling.joins import lookup
from spendlake.workspace import temporary_copy

RECORDS_PER_FILE = 1_000_000

_LINE_BITS = 32


def restore_exports(
    lines_df: DataFrame,
    output_dir: str,
    outer_folders: Sequence[str] = (),
    records_per_volume: int = RECORDS_PER_FILE,
) -> None:
    """Write rows of ``export_id``, ``line_no`` and ``line_text`` as files under a new ``output_dir``.

    ``outer_folders`` lists additional partition columns, placed above ``export_id`` in the directory layout.
    """
    partition_cols = [*outer_folders, "export_id", "volume"]
    volume = floor_divide(col("line_no") - col("header_line_no"), records_per_volume)
    with temporary_copy(
        extract_header_records(lines_df), "export-headers"
    ) as headers_df:
        volume_lines_df = lookup(lines_df, headers_df, ["export_id"]).withColumn(
            "volume", volume
        )
        sorted_df = (
            _with_repeated_headers(volume_lines_df, partition_cols)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, "line_no")
        )
        sorted_df.drop("line_no").write.partitionBy(*partition_cols).text(
            output_dir, lineSep="\n"
        )


def _with_repeated_headers(
    lines_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    headers_df = (
        lines_df.where(col("volume") > 0)
        .select(*partition_cols, "header_line_no", "header")
        .distinct()
    )
    return lines_df.select(*partition_cols, "line_no", "line_text").union(headers_df)


def rejoin_volumes(records_df: DataFrame) -> DataFrame:
    """Merge restored volumes, parsing the numeric export ID from each file path and keeping one header per export."""
    path_pattern = r"/export_id=(-?\d+)/volume=(\d+)/[^/]+\z"
    export_id, volume = (
        regexp_extract("export_id", path_pattern, group).cast("bigint")
        for group in (1, 2)
    )
    return records_df.where((col("line_no") > 1) | (volume == 0)).select(
        export_id.alias("export_id"),
        (shiftleft(volume, _LINE_BITS) + col("line_no")).alias("line_no"),
        "line_text",
    )
