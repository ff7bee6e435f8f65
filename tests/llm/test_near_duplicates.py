"""Tests comparing ProbMinHash and near-duplicate classes with a brute-force all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, greatest, lit

from spendlake.llm.near_duplicates import NearDuplicates
from spendlake.llm.private_shingles import (
    compute_overlap_bounds,
    similarity_upper_bound,
)
from spendlake.llm.probminhash import ShingleBags
from spendlake.llm.texts import TextBuffer
from tests.llm.support import (
    LONG_ID,
    REPEATED_ID,
    assert_extra_columns_unchanged,
    make_corpus_df,
    replace_random_words,
    generate_text,
    shingles,
)
from tests.support import values

WEIGHTED_TEXTS = [
    "a a a b c",
    "a b b b d",
    "a b c d",
    "a a b b c c d d",
    "e",
    "a a a a a a a a a b",
]


def probability_jaccard(x: Counter, y: Counter) -> float:
    def weight(count: int) -> float:
        return 1 + math.log(count) if count else 0

    weight_pairs = Counter(
        (weight(x[shingle]), weight(y[shingle])) for shingle in x | y
    )
    return sum(
        count_i
        / sum(
            count_j * max(x_j / x_i, y_j / y_i)
            for (x_j, y_j), count_j in weight_pairs.items()
        )
        for (x_i, y_i), count_i in weight_pairs.items()
        if x_i and y_i
    )


def brute_force_classes(texts: list[str]) -> list[tuple[int, int]]:
    bags, classes = [Counter(shingles(text)) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            classes[i] != classes[j]
            and probability_jaccard(bags[i], bags[j]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted([classes[i], classes[j]])
            classes = [min_label if label == max_label else label for label in classes]
    return list(enumerate(classes))


def test_exact_similarity_upper_bound_and_estimate():
    bags = ShingleBags.of(TextBuffer.of(pa.array(WEIGHTED_TEXTS)), 1)
    signatures = bags.signatures(4096)
    upper_bounds = bags.similarity_bounds()
    for i, j in combinations(range(len(WEIGHTED_TEXTS)), 2):
        expected = probability_jaccard(
            Counter(WEIGHTED_TEXTS[i].split()), Counter(WEIGHTED_TEXTS[j].split())
        )
        assert bags.similarity(i, j) == pytest.approx(expected)
        assert upper_bounds[i, j] >= expected - 1e-12
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(2_000), "short", ""]
    batch_signatures = ShingleBags.of(TextBuffer.of(pa.array(texts)), 5).signatures(160)
    for text, signature in zip(texts, batch_signatures):
        assert (
            ShingleBags.of(TextBuffer.of(pa.array([text])), 5)
            .signatures(160)[0]
            .tolist()
            == signature.tolist()
        )


@pytest.mark.parametrize("block_rows", [256, 6])
def test_classes_match_brute_force(spark, as_on_a_cluster, block_rows):
    variants = [
        replace_random_words(generate_text(150, "loose"), i % 7, i) for i in range(70)
    ]
    variants += [replace_random_words(text, 1, "twin") for text in variants[6::7]]
    chain = [
        " ".join(generate_text(400, "chain").split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    boilerplate = [
        f"{generate_text(60, 'footer')} {generate_text(i, i)}" for i in range(0, 60, 3)
    ]
    repetitive = ["la " * 100, "la " * 30 + "di", "la " * 9 + "di da do", "la di " * 40]
    texts = [
        *chain[::2],
        *variants,
        *boilerplate,
        *repetitive,
        *chain[1::2],
        *[generate_text(30)] * 50,
    ]
    result_df = NearDuplicates(block_rows=block_rows).with_classes(
        make_corpus_df(spark, *texts)
    )
    assert values(result_df, "doc_id", "class_id") == brute_force_classes(texts)


def test_overlap_bounds_prune_documents_sharing_only_a_passage(spark):
    footer = generate_text(100, "footer")
    near_duplicates = [
        f"{footer} {generate_text(100, 'twin')}{suffix}" for suffix in ("", " again")
    ]
    texts = [
        *near_duplicates,
        footer,
        f"{footer} and little more",
        *(f"{footer} {generate_text(40, n)}" for n in range(30)),
    ]
    labeled_df = (
        make_corpus_df(spark, *texts)
        .withColumn("class_id", greatest("doc_id", lit(1)))
        .repartition(6)
    )
    pruned_df = compute_overlap_bounds(labeled_df, 5, parts=3).where(
        col("overlap.weight") < 0.8
    )
    assert values(pruned_df, "doc_id") == [(n,) for n in (0, 1, *range(4, 34))]


def test_overlap_upper_bound_is_never_below_exact_similarity(spark):
    rng = random.Random(0)
    words = [
        rng.choices("abcdefgh", k=rng.randint(1, 30)) + [f"own{n}"] * rng.randint(0, 3)
        for n in range(40)
    ]
    labeled_df = make_corpus_df(spark, *map(" ".join, words)).withColumn(
        "class_id", col("doc_id")
    )
    overlap_by_doc = dict(compute_overlap_bounds(labeled_df, 1, parts=2).collect())
    pairs = [
        (
            overlap_by_doc[i],
            overlap_by_doc[j],
            float(probability_jaccard(Counter(words[i]), Counter(words[j]))),
        )
        for i, j in combinations(range(len(words)), 2)
    ]
    upper_bound = similarity_upper_bound(col("one"), col("other"))
    assert (
        spark.createDataFrame(pairs, ["one", "other", "true"])
        .where(upper_bound < col("true") - 1e-9)
        .isEmpty()
    )


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    template = generate_text(200, "template")
    candidate_counts = []
    original_verified_links = NearDuplicates._verified_links

    def spy_verified_links(self, candidates_df, texts):
        candidate_counts.append(candidates_df.count())
        return original_verified_links(self, candidates_df, texts)

    monkeypatch.setattr(NearDuplicates, "_verified_links", spy_verified_links)
    pages = [f"{template} {generate_text(30 + i % 10, i)}" for i in range(400)]
    near_duplicates = [f"{page} again" for page in pages[:4]]
    result_df = NearDuplicates(block_rows=8).with_classes(
        make_corpus_df(spark, *pages, *near_duplicates)
    )
    assert values(result_df, "doc_id", "class_id") == [
        (doc_id, doc_id % 400) for doc_id in range(404)
    ]
    pivot_pass_count, pairwise_pass_count = candidate_counts
    assert pairwise_pass_count <= 2 * pivot_pass_count


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(104).split()
    other_words = generate_text(104, 1).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    assert values(
        NearDuplicates().keep_one_per_class(make_corpus_df(spark, *texts)), "doc_id"
    ) == [(0,), (2,), (3,)]


def test_handles_edge_cases(odd_docs, no_docs):
    deduplicated_df = NearDuplicates().keep_one_per_class(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        (-8,),
        (1,),
        (4,),
        (LONG_ID,),
        (REPEATED_ID,),
        (None,),
    ]
    assert_extra_columns_unchanged(deduplicated_df)
    assert NearDuplicates().with_classes(no_docs).isEmpty()


def test_finds_duplicates_across_blocks_sharing_a_pivot(spark, monkeypatch):
    original_sketches = NearDuplicates._sketches

    def sketch_into_single_bucket(self, texts):
        return original_sketches(self, texts).withColumn("buckets", array(lit(0)))

    monkeypatch.setattr(NearDuplicates, "_sketches", sketch_into_single_bucket)
    template = generate_text(90, "template") + " la di" * 6
    texts = [
        f"{replace_random_words(template, i % 4, i)} {generate_text(i % 25, i)}"
        for i in range(90)
    ]
    texts += [replace_random_words(text, 1, "twin") for text in texts[3::8]]
    # The last text becomes the pivot and matches no other document.
    texts.append(generate_text(90, "stranger"))
    result_df = NearDuplicates(block_rows=5).with_classes(make_corpus_df(spark, *texts))
    assert values(result_df, "doc_id", "class_id") == brute_force_classes(texts)
