"""Tests for the array helpers, word splitting, shingling and the tokenizer."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendlake.llm import tokens
from spendlake.llm.arrays import merge_ranges
from spendlake.llm.texts import TextBuffer, iter_slices
from tests.llm.support import make_corpus_df, generate_text, shingles
from tests.support import values


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("ab é\n\t\x0b\x00 ", max_size=60), min_size=1, max_size=6
    ),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    text_indices, hashes = TextBuffer.of(pa.array(texts, pa.string())).shingles(width)
    expected = [
        (index, shingle)
        for index, text in enumerate(texts)
        for shingle in shingles(text, width)
    ]
    assert text_indices.tolist() == [index for index, _ in expected]
    raw_shingles = [shingle for _, shingle in expected]
    assert (
        len(set(zip(raw_shingles, hashes.tolist())))
        == len(set(raw_shingles))
        == len(set(hashes.tolist()))
    )


def test_merged_ranges_preserve_coverage_without_overlap_or_adjacency():
    rng = random.Random(0)
    ranges = [
        (rng.randrange(3), start, start + rng.randint(1, 4))
        for start in rng.choices(range(90), k=70)
    ]
    merged = list(zip(*merge_ranges(*map(np.array, zip(*ranges)))))

    def get_covered_positions(spans):
        return {
            (group_id, position)
            for group_id, start, end in spans
            for position in range(start, end)
        }

    assert get_covered_positions(merged) == get_covered_positions(ranges)
    assert all(
        (left[0], left[2]) < right[:2] for left, right in zip(merged, merged[1:])
    )


def test_slices_cover_all_rows_and_isolate_oversized_text():
    column = pa.array(["a", "b" * 3_000_000, None, "c"])
    assert [(row_slice.start, row_slice.stop) for row_slice in iter_slices(column)] == [
        (0, 1),
        (1, 2),
        (2, 4),
    ]


def test_tokens_round_trip_and_are_independent_of_chunk_size(spark, monkeypatch):
    tokenizer = tokens.Tokenizer.load(spark)
    text = generate_text(400) + "  <|endoftext|> it's   😀"
    token_ids = tokenizer.encode(text)
    assert (
        tokenizer.decode(token_ids) == text
        and token_ids.count(tokenizer.end_of_text) == 1
    )
    counts_df = make_corpus_df(spark, None, "", text, " " * 3_000_000).withColumn(
        "n", tokenizer.count()
    )
    assert values(counts_df, "doc_id", "n")[:3] == [(0, 1), (1, 1), (2, len(token_ids))]
    monkeypatch.setattr(tokens, "_CHUNK_CHARS", 50)
    assert tokenizer.encode(text) == token_ids
