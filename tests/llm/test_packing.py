"""Tests for best-fit packing: worked examples and an exact token round trip."""

import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql.functions import lit

from spendlake.llm.packing import (
    pack_best_fit,
    build_sequences,
    plan_packing,
    pack_texts,
)
from spendlake.llm.tokens import Tokenizer
from tests.llm.support import (
    make_corpus_df,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_records

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint"


def assert_valid_packing(
    pieces: list[dict], sizes: list[tuple], lengths: list[int]
) -> None:
    """Assert that sequences and documents have no gaps or overlaps, and each sequence is the shortest that fits."""
    filled, placed = Counter(), defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_offset"], piece["piece_tokens"])
    ):
        sequence_key = piece["sequence_id"], piece["sequence_length"]
        assert piece["sequence_offset"] == filled[sequence_key]
        filled[sequence_key] += piece["piece_tokens"]
    for piece in sorted(pieces, key=lambda piece: piece["doc_offset"]):
        doc_key = piece["doc_id"], piece["n_tokens"], piece["copy"]
        assert piece["doc_offset"] == placed[doc_key]
        placed[doc_key] += piece["piece_tokens"]
    assert all(
        length == min(size for size in lengths if size >= used)
        for (_, length), used in filled.items()
    )
    assert Counter(
        (doc_id, n_tokens) for (doc_id, _, _), n_tokens in placed.items()
    ) == Counter(sizes)


def test_places_item_in_tightest_fitting_bin():
    assert pack_best_fit([6, 5, 4, 4, 1], {10: 1}) == (
        [0, 1, 0, 1, 1],
        [0, 0, 6, 5, 9],
        [10, 10],
    )


def test_opens_bin_with_lowest_cost_per_token_then_downsizes():
    costs = {4: 5.0, 8: 8.0, 16: 20.0}
    assert pack_best_fit([12, 6, 4, 3], costs) == (
        [0, 1, 0, 2],
        [0, 0, 12, 0],
        [16, 8, 4],
    )


def test_packing_is_valid_efficient_and_independent_of_partitioning(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    sizes = [(n, int(rng.lognormvariate(6.5, 1.2))) for n in range(4_000)] + [
        (-1, 700)
    ] * 2_000
    sizes_df = make_df(spark, sizes, SIZES_SCHEMA)
    sort_columns = ("sequence_id", "sequence_offset", "doc_id")
    pieces = collect_records(plan_packing(sizes_df, pool_pieces=1_000), *sort_columns)
    assert_valid_packing(pieces, sizes, [512, 1024, 2048, 4096, 8192])
    capacity = sum(
        {piece["sequence_id"]: piece["sequence_length"] for piece in pieces}.values()
    )
    assert sum(size for _, size in sizes) / capacity > 0.98
    assert (
        len({piece["sequence_id"] >> 32 for piece in pieces if piece["doc_id"] == -1})
        > 3
    )
    assert (
        collect_records(
            plan_packing(sizes_df.repartition(3), pool_pieces=1_000), *sort_columns
        )
        == pieces
    )


def test_texts_round_trip_through_sequences(spark):
    texts = [generate_text(n_words, n_words) for n_words in (0, 1, 7, 20, 33, 200)]
    tokenizer = Tokenizer.load(spark)
    docs = make_corpus_df(spark, *texts)
    placements = plan_packing(
        docs.withColumn("n_tokens", tokenizer.count()), {32: 40, 128: 128}
    )
    rows = collect_records(
        build_sequences(
            placements, docs.withColumn("tokens", tokenizer.ids()), padding=-1
        )
    )
    sequences = {row["sequence_id"]: row["tokens"] for row in rows}
    tokens_by_doc = defaultdict(list)
    for piece in collect_records(placements, "doc_id", "doc_offset"):
        sequence = sequences[piece["sequence_id"]]
        assert len(sequence) == piece["sequence_length"]
        tokens_by_doc[piece["doc_id"]] += sequence[piece["sequence_offset"] :][
            : piece["piece_tokens"]
        ]
    assert [tokenizer.decode(tokens) for tokens in tokens_by_doc.values()] == texts
    assert all(set(row["tokens"][sum(row["piece_lengths"]) :]) <= {-1} for row in rows)


def test_handles_edge_case_rows(spark, no_docs):
    sizes = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, -3),
        (3, 0),
        (4, 8),
        (4, 16),
        (5, 10_001),
    ]
    pieces = collect_records(
        plan_packing(
            make_df(spark, sizes, SIZES_SCHEMA).withColumn("count", lit("mine")),
            {4: 5, 8: 8},
        )
    )
    assert_valid_packing(
        pieces, [(doc_id, max(n_tokens or 0, 0)) for doc_id, n_tokens in sizes], [4, 8]
    )
    assert plan_packing(no_docs.withColumn("n_tokens", lit(1))).isEmpty()
    with pytest.raises(ValueError, match="at least one sequence length"):
        plan_packing(no_docs, {})


def test_pack_texts_preserves_all_pieces_of_edge_case_rows(spark, no_docs):
    tokenizer = Tokenizer.load(spark)
    costs = {64: 80, 4096: 4096}
    rows = [
        *make_edge_case_rows(),
        (4, "two", None, None, None),
        (None, "two", None, None, None),
    ]
    expected, actual = Counter(), Counter()
    for doc_id, text, *_ in rows:
        tokens = tokenizer.encode(text or "")
        expected.update(
            (doc_id, tuple(tokens[start : start + 4096]))
            for start in range(0, len(tokens), 4096)
        )
    for sequence in collect_records(
        pack_texts(make_documents_df(spark, rows), tokenizer, costs)
    ):
        assert len(sequence["tokens"]) in costs
        tokens = iter(sequence["tokens"])
        for doc_id, length in zip(
            sequence["doc_ids"], sequence["piece_lengths"], strict=True
        ):
            actual[doc_id, tuple(islice(tokens, length))] += 1
        assert set(tokens) <= {tokenizer.end_of_text}
    assert actual == expected
    assert pack_texts(no_docs, tokenizer).isEmpty()
