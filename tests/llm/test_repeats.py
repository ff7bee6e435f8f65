"""Tests for repeated substring detection, checked against a brute-force sliding-window search."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from spendlake.llm.corpus import read_documents
from spendlake.llm.repeats import remove_repeats, with_repeated_spans
from spendlake.llm.suffix_order import longest_previous_factors, iter_suffix_arrays
from tests.llm.support import (
    REPEATED_ID,
    assert_extra_columns_unchanged,
    make_corpus_df,
    generate_text,
)
from tests.support import make_df, collect_records, values


def brute_force_spans(texts: list[str | None], window: int) -> list[tuple[list, list]]:
    """Return each text's repeated byte spans as a pair: (occurrences after the first, all occurrences)."""
    encoded = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [data[start : start + window] for start in range(len(data) - window + 1)]
        for data in encoded
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    expected = []
    for ngrams in ngrams_by_doc:
        later_spans, repeated_spans = [], []
        for start, ngram in enumerate(ngrams):
            for spans, is_match in (
                (later_spans, ngram in seen),
                (repeated_spans, ngram_counts[ngram] > 1),
            ):
                if is_match and spans and spans[-1]["end"] >= start:
                    spans[-1]["end"] = start + window
                elif is_match:
                    spans.append({"start": start, "end": start + window})
            seen.add(ngram)
        expected.append((later_spans, repeated_spans))
    return expected


def collect_repeated_spans(docs, *args) -> list[tuple[list, list]]:
    rows = collect_records(with_repeated_spans(docs, *args).drop("text"), "doc_id")
    return [(row["later_spans"], row["repeated_spans"]) for row in rows]


@pytest.mark.parametrize("seed", range(20))
def test_longest_previous_factors_match_brute_force(seed):
    text = "".join(random.Random(seed).choices("ab", [1 + seed, 1], k=90))
    order = sorted(range(len(text)), key=lambda start: text[start:])

    def lcp_length(left: int, right: int) -> int:
        return len(os.path.commonprefix([text[left:], text[right:]]))

    factors, sources = longest_previous_factors(
        np.array(order), np.array([0, *map(lcp_length, order, order[1:])])
    )
    assert factors.tolist() == [
        max((lcp_length(start, prev) for prev in range(start)), default=0)
        for start in order
    ]
    for start, factor, source in zip(order, factors, sources):
        assert (
            not factor
            or order[source] < start
            and lcp_length(start, order[source]) == factor
        )


def test_induced_suffix_arrays_are_sorted_with_correct_lcp():
    rng = np.random.default_rng(0)
    pieces = rng.choice(np.array([0, 0, 0, 200], np.uint8), (60, 14))
    groups = rng.integers(0, 3, 60)
    for column, order, lcp in iter_suffix_arrays(pieces, groups, 6):
        suffixes = [
            bytes([groups[row], *pieces[row, column : column + 6]]) for row in order
        ]
        assert suffixes == sorted(suffixes)
        assert lcp.tolist() == [
            0,
            *(
                max(len(os.path.commonprefix(pair)) - 1, 0)
                for pair in zip(suffixes, suffixes[1:])
            ),
        ]


@pytest.mark.parametrize(
    ("window", "group_pieces"), [(1, 1024), (9, 1024), (13, 6), (40, 4)]
)
def test_spans_match_brute_force_on_random_small_alphabet_texts(
    spark, as_on_a_cluster, window, group_pieces
):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("abé\n", k=rng.randint(1, 2 * window))) for _ in range(12)
    ] + ["a" * 3 * window]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(60)]
    assert collect_repeated_spans(
        make_corpus_df(spark, *texts), window, group_pieces
    ) == brute_force_spans(texts, window)


def test_skewed_passage_is_split_across_tasks_without_losing_spans(
    spark, as_on_a_cluster
):
    passage = generate_text(60, "shared")
    texts = [
        f"{generate_text(index % 40, index)} {passage} {generate_text(30, -index)}"
        for index in range(150)
    ]
    texts += ["ab " * 30_000, generate_text(15_000) * 2, passage[:150], passage[150:]]
    assert collect_repeated_spans(
        make_corpus_df(spark, *texts), 200, 8
    ) == brute_force_spans(texts, 200)


def test_spans_match_brute_force_on_sample_documents(spark, data_dir):
    docs = read_documents(spark, data_dir)
    assert collect_repeated_spans(docs) == brute_force_spans(
        [text for _, text in values(docs, "doc_id", "text")], 200
    )


def test_keeps_first_occurrence_unless_keep_first_is_false(spark):
    docs = make_corpus_df(spark, "one SHARED é", "SHARED è two", "SHARE")
    assert values(remove_repeats(docs, 6), "doc_id", "kept_bytes", "kept_text") == [
        (0, "one SHARED é".encode(), "one SHARED é"),
        (1, b"\xa8 two", "� two"),
        (2, b"SHARE", "SHARE"),
    ]
    assert values(remove_repeats(docs, 6, keep_first=False), "doc_id", "kept_bytes")[
        0
    ] == (0, b"one \xa9")


def test_duplicate_rows_count_as_one_document(spark, as_on_a_cluster):
    docs = make_df(
        spark, [(1, "abcdefgh")] * 40 + [(None, "xxcdefg")], "doc_id int, text string"
    ).repartition(8)
    spans = [{"start": 2, "end": 7}]
    assert collect_repeated_spans(docs, 4, 2) == [([], spans)] * 40 + [(spans, spans)]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = remove_repeats(odd_docs)
    assert_extra_columns_unchanged(result)
    assert result.count() == odd_docs.count()
    assert values(
        result.where("kept_text <> coalesce(text, '')"), "doc_id", "kept_text"
    ) == [(7, "")]
    assert values(result.where("size(repeated_spans) > 0"), "doc_id") == [
        (REPEATED_ID,),
        (REPEATED_ID,),
        (7,),
    ]
    assert remove_repeats(no_docs).isEmpty()
