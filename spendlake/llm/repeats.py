"""Exact substring deduplication of a corpus, using longest-previous-factor arrays.

Building a suffix array of the whole corpus would shuffle many times the corpus size. Instead, only the buckets in
which two suffixes can share ``min_bytes`` bytes are built:

1. List the anchor keys of each text, about one per 70 bytes. A key that occurs once cannot belong to a duplicate.
2. Shuffle the text segment around each remaining anchor by key. Each task sorts its suffixes and computes their
   longest previous factors. Bytes are compared, not hashes, so the result is exact.
3. Salt skewed keys across several tasks. Each task resolves its local duplicates and re-emits the first occurrences
   under longer keys, until every key fits in one task.
"""

from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendlake.llm.anchors import MAX_WINDOW
from spendlake.llm.arrays import merge_ranges
from spendlake.llm.frames import (
    join_lookup,
    freeing_shuffles,
    evaluate_once,
    unique_column_name,
)
from spendlake.llm.repeat_pieces import (
    FINDINGS_SCHEMA,
    compare_pieces,
    cut_pieces,
    list_keys,
)
from spendlake.llm.texts import text_or_empty
from spendlake.scaling.joins import broadcast_if_small, lookup
from spendlake.workspace import Materializer, materialize, scratch_space, temporary_copy

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MAX_ID = (1 << 63) - 1


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, segments_per_group: int = 1024
) -> DataFrame:
    """Add two array columns of UTF-8 byte ranges, each sorted and merged, with exclusive ends.

    ``repeated_spans`` covers every substring of ``min_bytes`` bytes that also starts elsewhere in any document,
    including overlapping matches. ``later_spans`` covers those that also start *earlier*, ordered by ``doc_id`` and
    then by offset. Matches never cross document boundaries, so null, empty and short texts get empty arrays.

    Rows with the same ID and text count as one document and get the same result. Different texts with the same ID are
    separate documents in a deterministic order, and null IDs sort last. ``segments_per_group`` limits how many
    segments of a common passage go into one suffix array; it does not change the result.
    """
    if not 1 <= min_bytes <= MAX_WINDOW or segments_per_group < 2:
        raise ValueError(
            f"min_bytes must be from 1 to {MAX_WINDOW}, and group_pieces at least 2"
        )
    key_cols = [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)).alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
    texts = docs.select(*key_cols, text_or_empty().alias("text"))
    with freeing_shuffles(docs.sparkSession), scratch_space(
        docs.sparkSession, "repeats"
    ) as materializer:
        spans = materialize(
            _merge_repeated_spans(
                _find_repeated_windows(
                    texts, min_bytes, segments_per_group, materializer
                ),
                min_bytes,
            ),
            "repeats",
        )
    temp_col = unique_column_name(docs, "spans")
    span_cols = {
        name: coalesce(col(temp_col)[name], array().cast(_SPANS_SCHEMA))
        for name in ("later_spans", "repeated_spans")
    }
    return (
        join_lookup(docs, struct(*key_cols), spans, temp_col)
        .withColumns(span_cols)
        .drop(temp_col)
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Apply ``with_repeated_spans`` and add the deduplicated text as ``kept_bytes`` and, for training, ``kept_text``.

    Later occurrences are removed, as are first ones if ``keep_first`` is false. Repeats are detected in the input
    only, not in the result. Where a removal splits a character, ``kept_text`` has the replacement character U+FFFD.
    """
    spans = col("later_spans" if keep_first else "repeated_spans")

    def remove_spans(content: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(octet_length(content)))
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "").cast("binary")

    return (
        with_repeated_spans(docs, min_bytes)
        .withColumn(
            "kept_bytes", evaluate_once(text_or_empty().cast("binary"), remove_spans)
        )
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
    )


def _find_repeated_windows(
    texts: DataFrame, window: int, segments_per_group: int, materializer: Materializer
) -> DataFrame:
    """Return runs of repeated windows. Every occurrence except the first is in a run marked ``earlier``."""
    schema = from_arrow_schema(FINDINGS_SCHEMA)
    is_unresolved = col("key").isNotNull()
    candidates = texts.join(
        _find_repeated_keys(texts, window, materializer), "text_hash"
    )
    findings = [
        materializer(candidates.mapInArrow(partial(cut_pieces, window=window), schema))
    ]
    cell = isqrt(window)
    while True:
        segments = findings[-1].where(is_unresolved).drop("earlier")
        num_salts = ceil(count("*") / segments_per_group)
        skewed_keys = materializer(
            segments.groupBy("key")
            .agg(num_salts.alias("parts"))
            .where(col("parts") > 1)
        )
        salt = pmod(
            xxhash64("doc_id", "text_hash", "start", lit(len(findings))), col("parts")
        )
        groups = (
            segments.join(broadcast_if_small(skewed_keys), "key", "left")
            .withColumns(
                {"group": xxhash64("key", salt), "partial": col("parts").isNotNull()}
            )
            .drop("key", "parts")
            .repartition("group")
            .sortWithinPartitions("group")
        )
        findings.append(
            materializer(
                groups.mapInArrow(
                    partial(compare_pieces, window=window, cell=cell), schema
                )
            )
        )
        if skewed_keys.isEmpty():
            return reduce(DataFrame.union, findings).where(~is_unresolved)
        cell = 1


def _find_repeated_keys(
    texts: DataFrame, window: int, materializer: Materializer
) -> DataFrame:
    """Return, for each ``text_hash``, its ``keys`` that occur more than once in the corpus."""
    anchor_keys = texts.drop("doc_id").mapInArrow(
        partial(list_keys, window=window), "text_hash bigint, key bigint"
    )
    with temporary_copy(anchor_keys, "anchors") as keys:
        repeated_keys = keys.groupBy("key").count().where(col("count") > 1)
        return materializer(
            lookup(keys, repeated_keys, ["key"])
            .groupBy("text_hash")
            .agg(collect_set("key").alias("keys"))
        )


def _merge_repeated_spans(repeated_windows: DataFrame, window: int) -> DataFrame:
    """Merge window runs into spans per document, with its ID and hash as ``key`` and both span arrays as ``value``."""

    @arrow_udf(f"later_spans {_SPANS_SCHEMA}, repeated_spans {_SPANS_SCHEMA}")
    def merge_runs(runs: pa.Array) -> pa.Array:
        parent_indices = runs.value_parent_indices().to_numpy()
        start, windows, earlier = (
            field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten()
        )
        span_arrays = []
        for mask in (earlier, np.ones_like(earlier)):
            doc_indices, starts, ends = merge_ranges(
                parent_indices[mask], start[mask], (start + windows + window - 1)[mask]
            )
            offsets = np.searchsorted(doc_indices, np.arange(len(runs) + 1)).astype(
                np.int32
            )
            span_arrays.append(
                pa.ListArray.from_arrays(
                    offsets,
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                )
            )
        return pa.StructArray.from_arrays(
            span_arrays, ["later_spans", "repeated_spans"]
        )

    run = struct("start", "windows", "earlier")
    runs_by_doc = repeated_windows.groupBy("doc_id", "text_hash").agg(
        collect_set(run).alias("runs")
    )
    return runs_by_doc.select(
        struct("doc_id", "text_hash").alias("key"), merge_runs("runs").alias("value")
    )
