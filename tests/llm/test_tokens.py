"""Tests that token IDs and counts match the result of encoding each text in a single call."""

import random

import pytest
from pyspark.sql.functions import concat, lit, size, unhex

from spendlake.llm.tokens import Tokenizer
from tests.llm.support import make_corpus_df, generate_text
from tests.support import values


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)


def test_counts_and_ids_match_unchunked_encoding(spark, tokenizer):
    rng = random.Random(0)
    fragments = [
        *"     \n\t\r\x1c\x85\xa0 　",
        "the",
        "It",
        "'s",
        "'",
        "12",
        ".",
        "é",
        "€",
        "語",
        "😀",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)]
    texts += [
        generate_text(40_000),
        f"a {'b' * 300} c d",
        "".join(rng.choices(fragments, k=200_000)),
    ]
    expected_ids = [
        [*tokenizer._encoding.value.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    rows = (
        make_corpus_df(spark, *texts)
        .select("doc_id", tokenizer.count(), tokenizer.ids())
        .collect()
    )
    assert [row[1:] for row in sorted(rows)] == [
        (len(tokens), tokens) for tokens in expected_ids
    ]


def test_counts_match_ids_for_split_words_and_invalid_utf8(spark, tokenizer):
    long_word = "ab1," * 40_000
    docs = make_corpus_df(
        spark,
        None,
        "",
        "one",
        long_word,
        f"a b\n\n {long_word} c d",
        f"a{' ' * 70_000}b c d",
    )
    # Add a copy of each document with synthetic invalid UTF-8 bytes appended.
    docs = docs.union(
        docs.withColumn(
            "text", concat("text", unhex(lit("20ff20c32061")).cast("string"))
        )
    )
    counts_df = docs.select(
        tokenizer.count().alias("counted"), size(tokenizer.ids()).alias("made")
    )
    assert all(
        n_tokens == n_ids >= 1
        for n_tokens, n_ids in values(counts_df, "counted", "made")
    )
