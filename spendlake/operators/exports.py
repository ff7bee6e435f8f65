"""Parse CSV records into raw rows using each export's own header.

The input has ``export_id``, ``line_no`` and ``line_text``. The record with the lowest ``line_no`` is the header.
Headers are joined to their records, so one job can read any number of files with different schemas.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    arrays_zip,
    bool_or,
    col,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    transform,
    when,
)

from spendlake.functions.csv_text import (
    ends_inside_quotes,
    split_fields,
    strip_byte_order_mark,
)
from spendlake.functions.measures import row_count
from spendlake.functions.numbers import constant_array
from spendlake.functions.text import quoted_col, null_if_missing
from spendlake.scaling.joins import lookup
from spendlake.schema import EVENT_FIELDS, TABLE_COLUMNS
from spendlake.workspace import materialize

# Metadata columns: a raw row's lineage, and how its field count compares with the header's.
EXPORT = "_export_id"
LINE_NO = "_line_no"
SHAPE = "_shape"

# Export statuses: the file-level rejection reasons in evaluation order, then the status for accepted exports.
EMPTY = "empty"
UNCLOSED_QUOTE = "unclosed_quote"
MISSING_COLUMNS = "missing_columns"
INGESTED = "ingested"


def extract_header_records(records: DataFrame) -> DataFrame:
    """Return each export's ``header`` text, ``header_line_no`` and count of non-empty ``data_records``."""
    header = min_by("line_text", "line_no")
    return records.groupBy("export_id").agg(
        header.alias("header"),
        F.min("line_no").alias("header_line_no"),
        (count_if(col("line_text") != "") - (header != "").cast("bigint")).alias(
            "data_records"
        ),
        bool_or(ends_inside_quotes(col("line_text"))).alias("is_cut_off"),
    )


def read_headers(records: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Return each export's header ``names``, ``missing`` and ``extra`` columns, ``status`` and ``accepted`` flag.

    Empty exports have no records, so they are detected only if a ``listing`` of every ``export_id`` is provided.
    """
    headers = extract_header_records(records)
    required = lit(list(EVENT_FIELDS))
    if listing is not None:
        headers = listing.join(headers, "export_id", "left").fillna(
            {"header": "", "data_records": 0}
        )
    status = (
        when(col("header_line_no").isNull(), EMPTY)
        .when(col("is_cut_off"), UNCLOSED_QUOTE)
        .when(size("missing") > 0, MISSING_COLUMNS)
        .otherwise(INGESTED)
    )
    return (
        headers.withColumn("names", split_fields(strip_byte_order_mark(col("header"))))
        .withColumn("missing", sort_array(array_except(required, "names")))
        .withColumn(
            "extra", sort_array(array_remove(array_except("names", required), ""))
        )
        .withColumns({"status": status, "accepted": status == INGESTED})
        .drop("header", "is_cut_off")
    )


def build_header_report(headers: DataFrame, *additional_columns: str) -> DataFrame:
    """Flatten the output of ``read_headers`` into a report."""
    return headers.select(
        "export_id",
        "accepted",
        array_join("missing", ",").alias("missing_columns"),
        array_join("extra", ",").alias("extra_columns"),
        "data_records",
        *additional_columns,
    )


def normalize_column_name(header: str) -> str:
    """Encode an extra header name as a table column name. The result depends only on the name, so it is stable across runs.

    Spark column names are case-insensitive, and internal columns start with an underscore. To avoid collisions,
    uppercase letters, a leading underscore and carets are escaped with a caret: ``Note`` is stored as ``^Note``.
    Letters with irregular case mappings are hex-encoded.
    """

    def escape_char(index: int, character: str) -> str:
        lower = character.lower()
        upper = character.upper()
        if character == lower and (len(upper) > 1 or upper.lower() == character):
            return (
                f"^{character}"
                if character == "^" or (index, character) == (0, "_")
                else character
            )
        return (
            f"^{character}" if lower.upper() == character else f"^({ord(character):x})"
        )

    return "".join(escape_char(*entry) for entry in enumerate(header))


def header_name(column: str) -> str:
    """Decode a column name produced by ``normalize_column_name`` back to the original header name."""
    return re.sub(
        r"\^(?:\(([0-9a-f]+)\)|(.))",
        lambda match: match[2] or chr(int(match[1], 16)),
        column,
    )


def unpivot_extra_columns(events: DataFrame) -> DataFrame:
    """Unpivot extra columns to one row per non-missing ``value``, with the original header as ``column_name``."""
    extras = [column for column in events.columns if column not in TABLE_COLUMNS]
    names = constant_array(map(header_name, extras), "string")
    values = array(*(quoted_col(column).cast("string") for column in extras)).cast(
        "array<string>"
    )
    unpivoted = events.select(
        "event_id", inline(arrays_zip(names, values)).alias("column_name", "value")
    )
    return unpivoted.where(null_if_missing(col("value")).isNotNull())


def build_export_ledger(
    headers: DataFrame, valid_events: DataFrame, new_events: DataFrame
) -> DataFrame:
    """Report each export's status and record counts from the batch's valid events and those new to the table."""
    export_id = col(EXPORT).alias("export_id")
    records_read = when(col("accepted"), col("data_records")).otherwise(0)
    valid_counts = valid_events.groupBy(export_id).agg(
        row_count("valid"), count_distinct("event_id").alias("ids")
    )
    return (
        headers.join(valid_counts, "export_id", "left")
        .join(
            new_events.groupBy(export_id).agg(row_count("records_inserted")),
            "export_id",
            "left",
        )
        .fillna(0, ["valid", "ids", "records_inserted"])
        .select(
            "export_id",
            "status",
            records_read.alias("records_read"),
            (records_read - col("valid")).alias("records_invalid"),
            (col("valid") - col("ids")).alias("duplicates_removed"),
            "records_inserted",
        )
    )


def split_rows(
    records: DataFrame, headers: DataFrame, extras: Mapping[str, str]
) -> DataFrame:
    """Split the data records of accepted exports into unquoted strings: the nine event fields, then ``extras``.

    A field is null only if the record has too few fields or the export lacks that column.
    """
    column_mapping = {**{name: name for name in EVENT_FIELDS}, **extras}
    selected_names = constant_array(column_mapping, "string")
    layouts = headers.where("accepted").select(
        "export_id",
        "header_line_no",
        size("names").alias("width"),
        transform(
            selected_names, lambda name: array_position("names", name).cast("int") - 1
        ).alias("indexes"),
    )
    field_count = size("fields")
    shape = (
        when(field_count < col("width"), "short")
        .when(field_count > col("width"), "long")
        .otherwise("complete")
    )
    return (
        lookup(records.where(col("line_text") != ""), layouts, ["export_id"])
        .where(col("line_no") > col("header_line_no"))
        .withColumn("fields", split_fields(col("line_text")))
        .select(
            col("export_id").alias(EXPORT),
            col("line_no").alias(LINE_NO),
            *(
                get("fields", get("indexes", i)).alias(column)
                for i, column in enumerate(column_mapping.values())
            ),
            shape.alias(SHAPE),
        )
    )


def scan_records(records: DataFrame, extra_names: Iterable[str] = ()) -> DataFrame:
    """Parse all exports into one DataFrame of raw strings in file order, converting missing-value tokens to null."""
    extras = {name: normalize_column_name(name) for name in extra_names}
    headers = materialize(read_headers(records), "export-headers")
    return split_rows(records, headers, extras).select(
        col(EXPORT).alias("export_id"),
        col(LINE_NO).alias("line_no"),
        *(
            null_if_missing(quoted_col(column)).alias(column)
            for column in (*EVENT_FIELDS, *extras.values())
        ),
        col(SHAPE).alias("shape"),
    )
