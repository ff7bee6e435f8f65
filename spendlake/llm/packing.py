"""Best-fit packing of documents into variable-length training sequences.

Implements best-fit decreasing for bins of variable size and cost (Crainic et al. 2011). Each document is assigned to
the open sequence with the least remaining capacity that fits it. If none fits, a new sequence is opened with the
lowest cost per token among the lengths that do. Finally, each sequence is downsized to the cheapest length that fits.

Documents are hashed into bounded-size pools that are packed independently, so the result does not depend on the
partitioning and a retried task repacks only its own pools.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spendlake.llm.arrays import ragged_range
from spendlake.llm.frames import count_or_zero
from spendlake.llm.tokens import Tokenizer
from spendlake.scaling.joins import lookup
from spendlake.workspace import materialize

_POOL_BITS = 32


def compute_training_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_parity: float = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    The cost is the length plus a fixed ``overhead`` and a quadratic attention term, which equals the length at
    ``attention_parity`` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


class Packing(NamedTuple):
    """A bin packing result: the bin index and offset of each item, and the length of each bin."""

    bins: list[int]
    offsets: list[int]
    lengths: list[int]


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float], min_open_length: int = 0
) -> Packing:
    """Pack items by best fit in the given order, then downsize the bins."""
    by_unit_cost = sorted(costs, key=lambda length: (costs[length] / length, -length))
    by_cost = sorted(costs, key=lambda length: (costs[length], length))
    open_bins: list[tuple[int, int]] = []
    bins, offsets, loads = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            capacity, bin_id = open_bins.pop(best_fit_idx)
        else:
            capacity = next(
                length
                for length in by_unit_cost
                if length >= max(size, min_open_length)
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        insort(open_bins, (capacity - size, bin_id))
    return Packing(
        bins,
        offsets,
        [next(length for length in by_cost if length >= load) for load in loads],
    )


def find_min_cost_packing(sizes: Sequence[int], costs: Mapping[int, float]) -> Packing:
    """Run ``pack_best_fit`` for each candidate ``min_open_length`` and return the cheapest packing.

    A length with a higher cost per token can be cheaper overall if it needs less padding.
    """
    most_efficient_length = min(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    packings = (
        pack_best_fit(sizes, costs, length)
        for length in sorted(costs)
        if length >= most_efficient_length
    )
    return min(
        packings, key=lambda packing: sum(costs[length] for length in packing.lengths)
    )


def plan_packing(
    sizes: DataFrame, costs: Mapping[int, float] | None = None, pool_pieces: int = 4096
) -> DataFrame:
    """Assign documents to sequences based on ``doc_id`` and ``n_tokens``. Other columns are ignored.

    ``costs`` maps each allowed length to its cost. Only documents that exceed the maximum length are split, into
    pieces of that length plus a remainder. Returns one row per piece:

    - ``sequence_id``, ``sequence_length``, and the piece's ``sequence_offset``
    - ``doc_id``, its ``n_tokens``, and ``copy``, a zero-based index among rows with the same ID and token count
    - ``doc_offset`` and ``piece_tokens``: the piece's token range within the document

    Every input row is placed, even if its ID is null. A null, negative or zero count produces one empty piece.
    """
    costs = dict(compute_training_costs() if costs is None else costs)
    if min(costs, default=0) < 1 or pool_pieces < 1:
        raise ValueError(
            "Give at least one sequence length; lengths and pool_pieces must be positive"
        )
    max_length = max(costs)
    batch_size = max(pool_pieces // 16, 1)
    counts = sizes.groupBy(
        col("doc_id").cast("bigint").alias("doc_id"),
        count_or_zero("n_tokens").alias("n_tokens"),
    )
    counts = materialize(counts.count(), "document-sizes")
    num_pieces = counts.agg(
        F.sum(col("count") * greatest(ceil(col("n_tokens") / max_length), lit(1)))
    ).first()[0]
    num_pools = max(math.ceil((num_pieces or 0) / pool_pieces), 1)

    def pack_pool(batches: pa.Table) -> pa.Table:
        return _pack_pool(
            batches.sort_by(
                [(name, "ascending") for name in ("doc_id", "n_tokens", "first_copy")]
            ),
            costs,
        )

    # Spread heavily duplicated rows across pools in batches to avoid skew.
    batches = (
        counts.withColumn(
            "first_copy", explode(sequence(lit(0), col("count") - 1, lit(batch_size)))
        )
        .withColumn("count", least(col("count") - col("first_copy"), lit(batch_size)))
        .withColumn(
            "pool", pmod(xxhash64("doc_id", "n_tokens", "first_copy"), lit(num_pools))
        )
    )
    output_columns = "sequence_id sequence_length sequence_offset doc_id n_tokens copy doc_offset piece_tokens".split()
    return batches.groupBy("pool").applyInArrow(
        pack_pool, ", ".join(f"{name} bigint" for name in output_columns)
    )


def _pack_pool(batches: pa.Table, costs: Mapping[int, float]) -> pa.Table:
    max_length = max(costs)
    batch_idx, copy_idx = ragged_range(batches["count"].to_numpy())
    token_counts = batches["n_tokens"].to_numpy()[batch_idx]
    row_idx, piece_idx = ragged_range(
        np.maximum((token_counts + max_length - 1) // max_length, 1)
    )
    piece_sizes = np.minimum(token_counts[row_idx] - piece_idx * max_length, max_length)
    order = np.argsort(-piece_sizes, kind="stable")
    row_idx = row_idx[order]
    piece_idx = piece_idx[order]
    piece_sizes = piece_sizes[order]
    bins, offsets, lengths = map(
        np.array, find_min_cost_packing(piece_sizes.tolist(), costs)
    )
    return pa.table(
        {
            "sequence_id": (batches["pool"][0].as_py() << _POOL_BITS) + bins,
            "sequence_length": lengths[bins],
            "sequence_offset": offsets,
            "doc_id": batches["doc_id"].take(batch_idx[row_idx]),
            "n_tokens": token_counts[row_idx],
            "copy": batches["first_copy"].to_numpy()[batch_idx[row_idx]]
            + copy_idx[row_idx],
            "doc_offset": piece_idx * max_length,
            "piece_tokens": piece_sizes,
        }
    )


def build_sequences(
    placements: DataFrame, tokenized: DataFrame, padding: int, listed_id: str = "doc_id"
) -> DataFrame:
    """Build the sequences planned by ``plan_packing`` from ``doc_id`` and ``tokens``, given as one row per ID.

    Returns ``sequence_id``, ``tokens`` padded to the sequence length, and the ordered ``doc_ids`` and ``piece_lengths``
    needed to derive attention masks. ``doc_ids`` is taken from the ``listed_id`` column of ``tokenized``.
    """
    doc_tokens = tokenized.select(
        "doc_id",
        F.size("tokens").alias("n_tokens"),
        col(listed_id).alias("listed_id"),
        "tokens",
    )
    tokens = F.slice("tokens", col("doc_offset") + 1, col("piece_tokens"))
    piece = struct("sequence_offset", "listed_id", tokens.alias("tokens"))
    sequences = (
        lookup(
            placements.where(col("piece_tokens") > 0),
            doc_tokens,
            ["doc_id", "n_tokens"],
        )
        .groupBy("sequence_id", "sequence_length")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("piece_tokens").alias("used"),
        )
    )
    pad_tokens = array_repeat(
        lit(padding), (col("sequence_length") - col("used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.tokens"), pad_tokens).alias("tokens"),
        col("pieces.listed_id").alias("doc_ids"),
        transform("pieces.tokens", lambda tokens: F.size(tokens)).alias(
            "piece_lengths"
        ),
    )


def pack_texts(
    docs: DataFrame, tokenizer: Tokenizer, costs: Mapping[int, float] | None = None
) -> DataFrame:
    """Tokenize each row once and return packed sequences in the ``build_sequences`` schema, padded with end-of-text.

    Duplicate rows are all packed, and IDs may be null or non-unique. A null or empty text becomes one end-of-text
    token. Other columns are ignored, and empty input produces no sequences.
    """
    # An ID may map to several texts, so key rows by a hash of the ID and text, plus the token count.
    keyed_docs = docs.select(
        col("doc_id").alias("given_id"),
        xxhash64("doc_id", "text").alias("doc_id"),
        tokenizer.ids().alias("tokens"),
    )
    tokenized = materialize(
        keyed_docs.withColumn("n_tokens", F.size("tokens")), "tokens"
    )
    unique_docs = tokenized.dropDuplicates(["doc_id", "n_tokens"])
    return build_sequences(
        plan_packing(tokenized, costs),
        unique_docs,
        tokenizer.end_of_text,
        listed_id="given_id",
    )
