"""Tests for temperature mixing: exponent selection, source quotas and sampling."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from spendlake.llm.mixing import Mixture, SourceSizes
from tests.llm.support import assert_extra_columns_unchanged
from tests.support import make_df, values

SOURCE_SIZES = SourceSizes(
    tokens=np.array([100.0, 1_000, 50_000]), sources=np.array([2.0, 1, 1])
)


def weights(exponent: float) -> np.ndarray:
    powers = np.array([100.0, 100, 1_000, 50_000]) ** exponent
    return powers / powers.sum()


def test_exponent_achieves_target_entropy():
    mix_weights = weights(
        SOURCE_SIZES.exponent_for(budget=100, target_entropy=0.8, max_epochs=100)
    )
    assert -(mix_weights * np.log(mix_weights)).sum() / math.log(4) == pytest.approx(
        0.8
    )
    assert SOURCE_SIZES.exponent_for(100, 0.01, 100) == 1 and SOURCE_SIZES.exponent_for(
        100, 1.0, 100
    ) == pytest.approx(0, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert weights(SOURCE_SIZES.exponent_for(50_000, 1.0, 3))[
        0
    ] * 50_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="more than 3 epochs"):
        SOURCE_SIZES.exponent_for(200_000, 1.0, 3)


def test_sampling_fills_quotas_and_repeats_documents_evenly(spark, as_on_a_cluster):
    rng = random.Random(0)
    docs = [
        (n, rng.choices(["web", "books", None], [30, 3, 1])[0], rng.randint(1, 200))
        for n in range(4_000)
    ]
    sizes_df = make_df(spark, docs, "doc_id bigint, source string, n_tokens bigint")
    mixture = Mixture.plan(
        sizes_df, budget=300_000, target_entropy=0.9, max_epochs=5, block_tokens=500
    )
    sampled_rows = values(
        mixture.draw(sizes_df), "mix_position", "source", "doc_id", "epoch", "n_tokens"
    )
    assert mixture.entropy == pytest.approx(0.9) and len(
        {row[2:4] for row in sampled_rows}
    ) == len(sampled_rows)

    tokens_by_source = {
        source: sum(doc[2] for doc in docs if doc[1] == source)
        for source in ("web", "books", None)
    }
    for source, source_tokens in tokens_by_source.items():
        quota = (
            300_000
            * source_tokens**mixture.exponent
            / sum(tokens**mixture.exponent for tokens in tokens_by_source.values())
        )
        source_rows = [row for row in sampled_rows if row[1] == source]
        assert abs(sum(row[4] for row in source_rows) - quota) <= 101
        assert sum(row[4] for row in source_rows if row[0] < 0.5) == pytest.approx(
            quota / 2, rel=0.1
        )
        sample_counts = Counter(row[2] for row in source_rows)
        assert {sample_counts[doc[0]] for doc in docs if doc[1] == source} == {
            quota // source_tokens,
            quota // source_tokens + 1,
        }

    first_epoch_ids, second_epoch_ids = (
        [row[2] for row in sampled_rows if row[1] is None and row[3] == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )
    repartitioned_mixture = Mixture.plan(
        sizes_df.repartition(3),
        budget=300_000,
        target_entropy=0.9,
        max_epochs=5,
        block_tokens=500,
    )
    assert (
        values(
            repartitioned_mixture.draw(sizes_df),
            "mix_position",
            "source",
            "doc_id",
            "epoch",
            "n_tokens",
        )
        == sampled_rows
    )


def test_handles_edge_cases(odd_docs, no_docs):
    sizes_df = odd_docs.withColumn("n_tokens", length("text") - 1)
    sampled_df = Mixture.plan(sizes_df, budget_share=2, target_entropy=0).draw(sizes_df)
    assert values(sampled_df, "doc_id", "source") == values(
        odd_docs.union(odd_docs), "doc_id", "source"
    )
    assert_extra_columns_unchanged(sampled_df)
    for docs_df in (no_docs, odd_docs):
        assert (
            Mixture.plan(docs_df.withColumn("n_tokens", lit(0))).draw(docs_df).isEmpty()
        )
