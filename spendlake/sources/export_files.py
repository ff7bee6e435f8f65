"""Read CSV export files of any size as numbered records.

A small file is read and split into records by a single task. A large file is read in parallel blocks, and its
line numbers are derived from per-block line counts. Compressed files are treated as large because their
uncompressed size is unknown. The text is shuffled only for large files with line breaks inside quoted fields.
For those, the quote state at each block boundary is resolved first, using the two-pass approach from Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics" (2019).
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from spendlake.functions.csv_text import (
    ends_inside_quotes,
    split_records,
    strip_byte_order_mark,
    strip_carriage_return,
)
from spendlake.functions.measures import row_count
from spendlake.workspace import Materializer, materialize

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_COMPRESSED_FILE_PATTERN = r"\.(?:gz|bz2|zstd?|lz4|snappy|deflate)\z"
_BLOCK_KEYS = ["export_id", "block"]


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List the ``export_id`` of every file at or under ``path``. Unlike a scan, this includes zero-byte files."""
    # inputFiles() URIs include an empty authority, which the file paths from a scan omit.
    files = [
        file.replace(":///", ":/", 1)
        for file in spark.read.text(path, recursiveFileLookup=True).inputFiles()
    ]
    return spark.createDataFrame(pa.table({"export_id": pa.array(files, pa.string())}))


def read_records(
    spark: SparkSession,
    path: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    keep: Materializer = partial(materialize, label="export-lines"),
) -> DataFrame:
    """Read the given files, or all files under a directory, as ``export_id``, ``line_no`` and ``line_text``.

    ``export_id`` is the file path and ``line_no`` the 1-based record number. Records may end in LF or CRLF.
    An unterminated quote is left open in the file's last record. Large files are materialized with ``keep``.
    """
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    is_small = (col("_metadata.file_size") <= whole_file_bytes) & ~is_compressed
    whole_files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    records_df = _read_whole_file_records(whole_files_df.where(is_small))
    # Spark pushes metadata filters down to the file listing, so counting partitions reads no data.
    if whole_files_df.where(~is_small).rdd.getNumPartitions():
        large_files_df = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).where(~is_small)
        records_df = records_df.unionByName(
            _read_split_file_records(large_files_df, keep)
        )
    return records_df.withColumn("line_text", strip_carriage_return(col("line_text")))


def _read_whole_file_records(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        col("_metadata.file_path").alias("export_id"),
        posexplode(split_records(strip_byte_order_mark(col("value")))).alias(
            "index", "line_text"
        ),
    ).select(
        "export_id", (col("index") + 1).cast("bigint").alias("line_no"), "line_text"
    )


def _read_split_file_records(files_df: DataFrame, keep: Materializer) -> DataFrame:
    # Positions depend on how Spark packs blocks into tasks, so materialize them to keep them stable.
    lines_df = keep(
        files_df.select(
            col("_metadata.file_path").alias("export_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = keep(_compute_block_metadata(lines_df))
    single_line_records_df = lines_df.join(
        blocks_df.where("lines_are_records"), _BLOCK_KEYS
    ).select(
        "export_id", (col("position") + col("shift")).alias("line_no"), "line_text"
    )
    multiline_blocks_df = blocks_df.where("NOT lines_are_records")
    if multiline_blocks_df.isEmpty():
        return single_line_records_df
    return single_line_records_df.unionByName(
        keep(
            _merge_multiline_records(
                lines_df.join(multiline_blocks_df, _BLOCK_KEYS, "left_semi")
            )
        )
    )


def _compute_block_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each block's position-to-line-number offset and whether every line of its file is a complete record."""
    file_window = Window.partitionBy("export_id")
    return (
        lines_df.groupBy(_BLOCK_KEYS)
        .agg(
            row_count("lines"),
            F.max("position").alias("last_position"),
            bool_or(ends_inside_quotes(col("line_text"))).alias("opens"),
        )
        .select(
            *_BLOCK_KEYS,
            (
                F.sum("lines").over(file_window.orderBy("block")) - col("last_position")
            ).alias("shift"),
            (~bool_or("opens").over(file_window)).alias("lines_are_records"),
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, including records that span block boundaries."""
    text = col("line_text")
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("position")
    line_quote_state = {
        "opens": ends_inside_quotes(text),
        "stays_open": ends_inside_quotes(concat(lit('"'), text)),
    }
    quote_state_df = lines_df.withColumns(line_quote_state).withColumns(
        _cumulative_quote_state(block_window)
    )

    ends_record = (
        ~when(col("starts_open"), col("stays_open")).otherwise(col("opens"))
    ).cast("bigint")
    prior_records_in_block = F.sum(ends_record).over(block_window) - ends_record
    sorted_lines = sort_array(collect_list(struct("block", "position", text)))
    return (
        quote_state_df.join(_compute_block_start_states(quote_state_df), _BLOCK_KEYS)
        .withColumn("line_no", col("records_before") + prior_records_in_block + 1)
        .withColumn(
            "begins",
            coalesce(lag(ends_record).over(block_window) == 1, ~col("starts_open")),
        )
        # An unterminated record could span most of the file. Its first line is enough to detect the open quote.
        .where((col("line_no") <= col("records_in_file")) | col("begins"))
        .groupBy("export_id", "line_no")
        .agg(array_join(sorted_lines["line_text"], "\n").alias("line_text"))
    )


def _cumulative_quote_state(window: WindowSpec) -> dict[str, Column]:
    """Accumulate the quote state of text segments from the start of the window through the current row.

    ``opens`` is true if a segment ends inside quotes when it starts outside them, and ``stays_open`` if it does
    so when it starts inside. Each segment therefore preserves, toggles or resets the state. The cumulative
    state is the value set by the last reset, inverted once for each toggle since.
    """
    opens = col("opens")
    stays_open = col("stays_open")
    toggle_parity = bit_xor((opens & ~stays_open).cast("int")).over(window) == 1
    base_state = last(
        when(opens == stays_open, opens != toggle_parity), ignorenulls=True
    ).over(window)
    return {
        "opens": coalesce(base_state, lit(False)) != toggle_parity,
        "stays_open": coalesce(base_state, lit(True)) != toggle_parity,
    }


def _compute_block_start_states(quote_state_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and the number of records completed before it and in the whole file."""
    file_window = Window.partitionBy("export_id").orderBy("block")
    record_count = when(col("starts_open"), col("ended_if_open")).otherwise(
        col("ended_if_closed")
    )
    return (
        quote_state_df.groupBy(_BLOCK_KEYS)
        .agg(
            count_if(~col("opens")).alias("ended_if_closed"),
            count_if(~col("stays_open")).alias("ended_if_open"),
            max_by("opens", "position").alias("opens"),
            max_by("stays_open", "position").alias("stays_open"),
        )
        .withColumns(_cumulative_quote_state(file_window))
        .withColumn("starts_open", lag("opens", default=False).over(file_window))
        .select(
            *_BLOCK_KEYS,
            "starts_open",
            (F.sum(record_count).over(file_window) - record_count).alias(
                "records_before"
            ),
            F.sum(record_count)
            .over(Window.partitionBy("export_id"))
            .alias("records_in_file"),
        )
    )
