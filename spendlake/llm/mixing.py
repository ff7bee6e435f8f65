"""Mix sources to target weights using temperature sampling.

A source's weight is its share of the tokens, raised to an exponent and normalised: 1 keeps the original proportions
and 0 weights all sources equally. Each source's documents are hashed into blocks. Every *epoch* (one pass over the
source) visits the blocks in a new permutation, and the final epoch stops when the source's token quota is reached.

The plan has one row per source, so sampling from it does not require sorting or counting the documents.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendlake.llm.frames import join_lookup, count_or_zero, unique_column_name
from spendlake.scaling.joins import broadcast_if_small, lookup
from spendlake.workspace import Materializer, materialize, scratch_space

_BISECTION_STEPS = 50

# A source's blocks are sorted in a single task, so cap their count at 2 ** 20 and let the block size grow instead.
_MAX_BLOCK_BITS = 20


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of per-source token totals. A corpus of T tokens has at most √(2T) distinct totals."""

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalised by its maximum; 1 for a single source."""
        if self.sources.sum() < 2:
            return 1.0
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(
            self.sources @ (weights * -np.log(weights)) / math.log(self.sources.sum())
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs over the smallest source, which is repeated the most."""
        return (
            budget * self.tokens.min() ** (exponent - 1) / self.normaliser(exponent)
            if len(self.tokens)
            else 0.0
        )

    def exponent_for(
        self, budget: int, target_entropy: float, max_epochs: float
    ) -> float:
        """Return the highest exponent that meets ``target_entropy``, increased if needed to respect ``max_epochs``."""
        if self.most_epochs(1.0, budget) > max_epochs * (1 + 1e-12):
            raise ValueError(
                f"A budget of {budget} tokens needs more than {max_epochs} epochs of the corpus"
            )
        candidate = _bisect(
            lambda exponent: self.entropy(exponent) >= target_entropy,
            safe=0.0,
            wished=1.0,
        )
        return _bisect(
            lambda exponent: self.most_epochs(exponent, budget) <= max_epochs,
            safe=1.0,
            wished=candidate,
        )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``sources`` has one row per ``source`` with its ``tokens``, ``weight`` and token ``quota``."""

    exponent: float
    entropy: float
    budget: int
    sources: DataFrame
    seed: int

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        *,
        budget: int | None = None,
        budget_share: float = 1.0,
        target_entropy: float = 0.98,
        max_epochs: float = 4.0,
        block_tokens: int = 1 << 16,
        seed: int = 0,
    ) -> Self:
        """Build a plan from the ``doc_id``, ``source`` and ``n_tokens`` of all documents, reading the input once.

        The mixture has ``budget`` tokens if given, otherwise ``budget_share`` of the corpus total. It stays as close to
        the original proportions as ``target_entropy`` (0 to 1) allows, with at most ``max_epochs`` epochs per source.
        Each source meets its quota to within half a document.

        Null is treated as a regular source. Null or negative counts become 0, and sources with no tokens are excluded.
        Rows of a source that share an ID, including null, are all counted and sampled together.
        """
        if (
            min(budget or 0, budget_share) < 0
            or not 0 <= target_entropy <= 1
            or block_tokens < 1
        ):
            raise ValueError(
                "The budget must be at least 0, target_entropy from 0 to 1 and block_tokens positive"
            )
        with scratch_space(sizes.sparkSession, "mixing") as checkpoint:
            sizes = checkpoint(
                sizes.select(
                    "doc_id", "source", count_or_zero("n_tokens").alias("n_tokens")
                )
            )
            totals = checkpoint(
                sizes.groupBy("source")
                .agg(F.sum("n_tokens").alias("tokens"))
                .where(col("tokens") > 0)
            )
            histogram = SourceSizes(
                *np.array(sorted(totals.groupBy("tokens").count().collect()), float)
                .reshape(-1, 2)
                .T
            )
            budget = (
                round(budget_share * (histogram.sources @ histogram.tokens))
                if budget is None
                else budget
            )
            exponent = histogram.exponent_for(budget, target_entropy, max_epochs)

            block_bits = ceil(log2(greatest(col("tokens") / block_tokens, lit(1))))
            quotas = (
                totals.withColumn(
                    "weight", F.pow("tokens", exponent) / histogram.normaliser(exponent)
                )
                .withColumn("quota", F.round(col("weight") * budget).cast("bigint"))
                .withColumn(
                    "full_epochs", call_function("div", col("quota"), col("tokens"))
                )
                .withColumn(
                    "blocks",
                    F.pow(2, least(block_bits, lit(_MAX_BLOCK_BITS))).cast("bigint"),
                )
            )
            sources = lookup(
                quotas,
                _find_partial_epoch_cutoffs(sizes, quotas, seed, checkpoint),
                ["source"],
                "left",
            )
            return cls(
                exponent,
                histogram.entropy(exponent),
                budget,
                materialize(sources, "mixture"),
                seed,
            )

    def draw(self, df: DataFrame) -> DataFrame:
        """Return one row for each time the plan samples an input row, with its 0-based ``epoch`` and ``mix_position``.

        The position (0 to 1) is the offset of the row's block as a fraction of its source's quota. Training in that
        order keeps the source weights constant over the whole run.
        """
        plan_col = unique_column_name(df, "plan")
        plans = self.sources.select(
            col("source").alias("key"), struct("*").alias("value")
        )
        plan, epoch = col(plan_col), col("epoch")
        sort_key = _epoch_sort_key(plan["blocks"], epoch, self.seed)
        position = (epoch + sort_key["block"] / plan["blocks"]) * try_divide(
            plan["tokens"], plan["quota"]
        )
        return (
            join_lookup(df, col("source"), broadcast_if_small(plans), plan_col, "inner")
            .withColumn("epoch", explode(sequence(lit(0), plan["full_epochs"])))
            .where((epoch < plan["full_epochs"]) | (sort_key <= plan["last_turn"]))
            .withColumn("mix_position", least(position, lit(1.0)))
            .drop(plan_col)
        )


def _bisect(predicate: Callable[[float], bool], safe: float, wished: float) -> float:
    """Return the value closest to ``wished`` that satisfies a monotonic predicate known to hold at ``safe``."""
    if predicate(wished):
        return wished
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wished) / 2
        safe, wished = (midpoint, wished) if predicate(midpoint) else (safe, midpoint)
    return safe


def _epoch_sort_key(num_blocks: Column, epoch: Column, seed: int) -> Column:
    """Return a document's sort key within an epoch: the rank of its block, then its position in the block.

    ``num_blocks`` is a power of two, so any odd stride visits every block exactly once.
    """

    def hash_with_seed(*cols: Column | str) -> Column:
        return xxhash64(lit(seed), *cols)

    doc_id = col("doc_id").cast("bigint")
    stride = pmod(hash_with_seed("source", epoch, lit("stride")), num_blocks).bitwiseOR(
        1
    )
    offset = pmod(hash_with_seed("source", epoch, lit("first")), num_blocks)
    rank = pmod(pmod(hash_with_seed(doc_id), num_blocks) * stride + offset, num_blocks)
    return struct(rank.alias("block"), hash_with_seed(doc_id, epoch).alias("place"))


def _find_partial_epoch_cutoffs(
    sizes: DataFrame, quotas: DataFrame, seed: int, checkpoint: Materializer
) -> DataFrame:
    """Find the cutoff (``last_turn``) of each source's partial epoch: first the block, then the document within it."""

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("n_tokens").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("n_tokens")

    keyed_docs = lookup(sizes, broadcast_if_small(quotas), ["source"]).select(
        "source",
        "n_tokens",
        (col("quota") % col("tokens")).alias("wanted"),
        inline(array(_epoch_sort_key(col("blocks"), col("full_epochs"), seed))),
    )
    cutoff_blocks = checkpoint(
        keyed_docs.groupBy("source", "wanted", "block")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("left", col("wanted") - sum_preceding_tokens("block"))
        .where(col("left").between(1, col("n_tokens")))
        .select("source", "block", "left")
    )
    cutoff_position = F.max(when(col("is_drawn"), col("place")))
    return (
        lookup(keyed_docs, broadcast_if_small(cutoff_blocks), ["source", "block"])
        .groupBy("source", "block", "left", "place")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn(
            "is_drawn",
            sum_preceding_tokens("place") + col("n_tokens") / 2 < col("left"),
        )
        .groupBy("source", "block")
        # A null ``place`` sorts first, so the epoch ends just before that block.
        .agg(struct("block", cutoff_position.alias("place")).alias("last_turn"))
        .drop("block")
    )
