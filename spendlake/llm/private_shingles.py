"""Pruning of candidate pairs between duplicate classes using shingle counts, without comparing texts.

A shingle is *private* if it occurs in only one class. If the shingles shared by two texts have total weights a and b,
their probability Jaccard similarity is at most 1 / (1/a + 1/b - 1), and private shingles bound both a and b. This
prunes large candidate groups caused by shared boilerplate, and pages that fill in the same template differently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, struct

from spendlake.functions.numbers import safe_divide
from spendlake.llm.arrays import is_run_start
from spendlake.llm.probminhash import ShingleBags
from spendlake.llm.texts import TextBuffer, map_texts, iter_slices

# One record per (shingle, document) pair. A NaN weight marks a shared (non-private) shingle.
_OCCURRENCE_DTYPE = np.dtype(
    [("shingle", "u8"), ("class_id", "i8"), ("doc_id", "i8"), ("weight", "f8")]
)

# A shingle with more map-side occurrences than this is shuffled as a single NaN marker.
# This is conservative: it can only reduce the number of documents pruned.
_MAX_SHUFFLED_OCCURRENCES = 8

_OVERLAP_FIELDS = ("weight", "shingles", "lightest", "surplus")


def compute_overlap_bounds(
    docs: DataFrame, shingle_words: int, parts: int
) -> DataFrame:
    """Return each ``doc_id`` with ``overlap``, an upper bound on what its ``text`` shares with any other ``class_id``.

    ``shingles`` and ``weight`` bound the count and total weight of shared shingles. Any n of them have a total weight
    of at most ``surplus + n * lightest``. Shingles are hashed into ``parts`` partitions, each loaded fully into memory.
    """

    def partition_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                occurrences = _collapse_shared_shingles(
                    _get_shingle_occurrences(batch[row_slice], shingle_words),
                    _MAX_SHUFFLED_OCCURRENCES,
                )
                partition_ids = (occurrences["shingle"] >> 32) * parts >> 32
                starts = np.flatnonzero(is_run_start(partition_ids))
                serialized = [
                    chunk.tobytes() for chunk in np.split(occurrences, starts[1:])
                ]
                yield pa.record_batch(
                    {"part": partition_ids[starts].view(np.int64), "uses": serialized}
                )

    def compute_private_deductions(partition: pa.Table) -> pa.Table:
        occurrences = _collapse_shared_shingles(
            np.frombuffer(b"".join(partition["uses"].to_pylist()), _OCCURRENCE_DTYPE),
            np.inf,
        )
        private = occurrences[~np.isnan(occurrences["weight"])]
        doc_ids, doc_idx, shingle_counts = np.unique(
            private["doc_id"], return_inverse=True, return_counts=True
        )
        weight = np.bincount(doc_idx, private["weight"]).astype(float)
        return pa.table(
            {"doc_id": doc_ids, "weight": -weight, "shingles": -shingle_counts}
        )

    def compute_doc_totals(column: pa.Array) -> pa.Array:
        bags = ShingleBags.of(TextBuffer.of(column), shingle_words)
        shingle_counts = np.diff(bags.bounds)
        min_weights = np.minimum.reduceat(bags.weights, bags.bounds[:-1])
        fields = [
            np.ones(len(bags)),
            shingle_counts,
            min_weights,
            1 - shingle_counts * min_weights,
        ]
        return pa.StructArray.from_arrays(fields, _OVERLAP_FIELDS)

    doc_totals = map_texts(
        compute_doc_totals,
        "weight double, shingles bigint, lightest double, surplus double",
        "text",
    )
    partitioned = docs.mapInArrow(partition_occurrences, "part bigint, uses binary")
    deductions = partitioned.groupBy("part").applyInArrow(
        compute_private_deductions, "doc_id bigint, weight double, shingles bigint"
    )
    overlap = struct(
        least(F.sum("weight"), lit(1.0)).alias("weight"),
        F.sum("shingles").alias("shingles"),
        F.max("lightest").alias("lightest"),
        F.max("surplus").alias("surplus"),
    )
    return (
        docs.select("doc_id", doc_totals.alias("whole"))
        .select("doc_id", "whole.*")
        .unionByName(deductions, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(overlap.alias("overlap"))
    )


def aggregate_overlap_bounds(overlap: Column) -> Column:
    """Return the field-wise maximum of a group's overlaps, valid for any member in ``similarity_upper_bound``."""
    return struct(*(F.max(overlap[field]).alias(field) for field in _OVERLAP_FIELDS))


def similarity_upper_bound(left: Column, right: Column) -> Column:
    """Return the maximum possible similarity of two documents from different classes, given their overlap bounds."""
    max_shared = least(left["shingles"], right["shingles"])
    a, b = (
        least(side["weight"], side["surplus"] + max_shared * side["lightest"])
        for side in (left, right)
    )
    return safe_divide(a * b, a + b - a * b)


def _get_shingle_occurrences(docs: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    bags = ShingleBags.of(TextBuffer.of(docs["text"]), shingle_words)
    id_columns = (docs[name].to_numpy()[bags.owner] for name in ("class_id", "doc_id"))
    return np.rec.fromarrays(
        [bags.hashes, *id_columns, bags.weights], _OCCURRENCE_DTYPE
    ).view(np.ndarray)


def _collapse_shared_shingles(
    occurrences: np.ndarray, max_occurrences: float
) -> np.ndarray:
    """Sort occurrences by shingle and collapse each shared shingle into a single NaN marker."""
    occurrences = occurrences[np.argsort(occurrences["shingle"])]
    is_first = is_run_start(occurrences["shingle"])
    shingle_idx = np.cumsum(is_first) - 1
    is_shared = np.bincount(shingle_idx) > max_occurrences
    is_shared[
        shingle_idx[
            np.isnan(occurrences["weight"])
            | (is_run_start(occurrences["class_id"]) & ~is_first)
        ]
    ] = True
    occurrences["weight"][is_shared[shingle_idx]] = np.nan
    return occurrences[is_first | ~is_shared[shingle_idx]]
