"""Tests comparing one-permutation MinHash estimates with exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spendlake.llm.fingerprints import Fingerprinter
from tests.llm.support import replace_random_words, generate_text, shingles
from tests.support import make_df, values


def compute_jaccard_errors(
    spark, fingerprinter: Fingerprinter, pairs: list[tuple[str, str]]
) -> np.ndarray:
    pairs_df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "n int, one string, other string",
    )
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("one"), fingerprinter.fingerprint("other")
    )
    estimates = np.array(
        [
            value
            for _, value in values(
                pairs_df.withColumn("likeness", similarity), "n", "likeness"
            )
        ]
    )
    assert ((0 <= estimates) & (estimates <= 1)).all()
    shingle_sets = [
        (set(shingles(left)), set(shingles(right))) for left, right in pairs
    ]
    return estimates - [
        len(left & right) / len(left | right) for left, right in shingle_sets
    ]


@pytest.mark.parametrize("bits", [1, 4, 8])
@pytest.mark.parametrize(
    "words", [14, 600], ids=["mostly borrowed bins", "mostly filled bins"]
)
def test_estimates_are_unbiased(spark, bits, words):
    pairs = [
        (
            generate_text(words, seed),
            replace_random_words(generate_text(words, seed), 1 + words // 15, seed),
        )
        for seed in range(200)
    ]
    errors = compute_jaccard_errors(spark, Fingerprinter(bits=bits), pairs)
    assert abs(errors.mean()) < 0.012 and errors.std() < (0.07 if bits == 1 else 0.04)


def test_similarity_is_one_for_identical_texts_and_low_for_unrelated_texts(spark):
    assert not compute_jaccard_errors(
        spark,
        Fingerprinter(),
        [(generate_text(90), generate_text(90)), ("", None), ("a  b", "a\nb")],
    ).any()
    assert (
        compute_jaccard_errors(
            spark,
            Fingerprinter(),
            [(generate_text(n, n), generate_text(n, -n)) for n in range(5, 100)],
        ).max()
        < 0.08
    )


def test_handles_edge_cases(odd_docs, no_docs):
    fingerprinter = Fingerprinter()
    fingerprinted_df = odd_docs.withColumn("mark", fingerprinter.fingerprint())
    fingerprints = dict(values(fingerprinted_df, "doc_id", "mark"))
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {128}
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[6] == fingerprints[7]
        and len(set(fingerprints.values())) == 6
    )
    assert fingerprinted_df.select(
        fingerprinter.likeness("mark", lit(None))
    ).first() == (None,)
    assert no_docs.select(fingerprinter.fingerprint()).collect() == []
    with pytest.raises(ValueError, match="bits must be"):
        Fingerprinter(bits=3)
