"""Tests for PII detection and the span tagger. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import inline

from spendlake.llm.corpus import read_documents
from spendlake.llm.crf import LinearChainCRF
from spendlake.llm.pii import PATTERN_KINDS, PiiScanner
from spendlake.llm.pii_examples import generate_training_examples
from spendlake.llm.span_tagger import SpanTagger
from spendlake.llm.spans import format_spans, filter_spans_by_kind
from tests.llm.support import make_corpus_df
from tests.support import make_df, values

LENGTHS = np.array([3, 1, 5, 2])
STARTS = np.cumsum(LENGTHS) - LENGTHS


@pytest.fixture(scope="module")
def scanner(spark) -> PiiScanner:
    return PiiScanner(SpanTagger.fit(generate_training_examples(spark)))


@pytest.fixture
def chain_and_features() -> tuple[LinearChainCRF, np.ndarray]:
    rng = np.random.default_rng(0)
    return LinearChainCRF(
        rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    ), rng.integers(6, size=(2, LENGTHS.sum()))


def brute_force_scores(crf: LinearChainCRF, features: np.ndarray) -> dict[tuple, float]:
    return {
        labels: crf.weights[features, labels].sum()
        + crf.transitions[(0, *labels), (*labels, 0)].sum()
        for labels in product(range(3), repeat=features.shape[1])
    }


def plain_matches(text: str) -> str:
    def digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(number: list[int]) -> bool:
        return (
            sum(
                sum(map(int, str(digit * (1 + index % 2))))
                for index, digit in enumerate(number[::-1])
            )
            % 10
            == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda ip: max(map(int, ip.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda card: 14 <= len(digits(card)) <= 19 and passes_luhn(digits(card)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda phone: 10 <= len(digits(phone)) <= 15,
        ),
    }
    matches = [
        (kind, m)
        for kind, (regex, check) in patterns.items()
        for m in re.finditer(regex, text)
        if check(m[0])
    ]
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda hit: hit[1].start())
    )


def test_viterbi_finds_highest_scoring_label_sequence(chain_and_features):
    crf, features = chain_and_features
    decoded = crf.decode(features, LENGTHS)
    for start, end in zip(STARTS, STARTS + LENGTHS):
        scores = brute_force_scores(crf, features[:, start:end])
        assert tuple(decoded[start:end]) == max(scores, key=scores.get)


def test_gradients_match_finite_differences(chain_and_features):
    crf, features = chain_and_features
    labels = np.arange(LENGTHS.sum()) % 3

    def compute_loss() -> float:
        segments = [slice(start, end) for start, end in zip(STARTS, STARTS + LENGTHS)]
        scored = [
            (brute_force_scores(crf, features[:, segment]), tuple(labels[segment]))
            for segment in segments
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[true_labels]
            for scores, true_labels in scored
        )

    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(features, labels, STARTS, LENGTHS)
    ):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_tagger_is_accurate_on_held_out_sentences(spark, scanner):
    rows = generate_training_examples(spark, 1_000, seed=1).collect()
    expected = {
        (index, tuple(span)) for index, row in enumerate(rows) for span in row.spans
    }
    predicted = set(scanner.tagger.tag([row.text for row in rows]))
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_redacts_handwritten_sentences(spark, scanner):
    redactions = {
        "😀 Ask Dr. Émilie Varga about it.": "😀 Ask Dr. [NAME] about it.",
        "Jo lives at 42 Larch Road, and was born on 03/04/1980.": "Jo lives at [ADDRESS], and was born on [BIRTHDATE].",
        "Try (555) 010-4477 or jo [at] mail [dot] test\nToday": "Try [CONTACT] or [CONTACT]\nToday",
        "use +1 (555) 010-4477 4111111111111111 or 4111111111111112": "use [CONTACT] [ACCOUNT] or 4111111111111112",
        "SSN: 078-05-1120": "SSN: [IDENTITY]",
        "mail jo@mail.test or +1 (555) 010-4477 from 10.0.0.1": "mail [EMAIL] or [PHONE] from [IP]",
    }
    clean = [
        "Released under the Open Data Commons License, version 2.1.",
        "In 1998, Big River Trading sold 300 boats.",
    ]
    result = make_corpus_df(spark, *redactions, *clean).withColumn(
        "masked", scanner.redact()
    )
    assert values(result, "doc_id", "masked") == list(
        enumerate([*redactions.values(), *clean])
    )


def test_finds_span_at_any_offset_in_long_line(scanner):
    texts = [
        f"{'word ' * offset}my name is Ada Quill and {'so on ' * 150}"
        for offset in range(180, 200)
    ]
    assert [
        texts[index][span.start : span.end] for index, span in scanner.tagger.tag(texts)
    ] == ["Ada Quill"] * 20


def test_fixed_patterns_match_reference_implementation(spark, scanner):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "a@b.c",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "😀",
        "\n",
        "1",
        "25",
        "1.2",
        "300.",
        "4111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments[rng.choice([0, 5, 12]) :], k=rng.randrange(30)))
        for _ in range(4_000)
    ]
    spans_df = make_corpus_df(spark, *texts).withColumn(
        "spans", format_spans(filter_spans_by_kind(scanner.spans(), *PATTERN_KINDS))
    )
    expected = list(enumerate(map(plain_matches, texts)))
    assert values(spans_df, "doc_id", "spans") == expected and all(
        kind in str(expected) for kind in PATTERN_KINDS
    )


def test_tagger_adds_only_phone_and_card_numbers_in_sample_documents(
    spark, training_dir, scanner
):
    tagger_spans = inline(filter_spans_by_kind("found", *scanner.tagger.kinds))
    spans = (
        read_documents(spark, training_dir)
        .withColumn("found", scanner.spans())
        .select("text", tagger_spans)
        .collect()
    )
    span_texts = [text[start:end] for text, _, start, end in spans]
    assert span_texts and all(
        re.search(r"\d{3}-\d{4}|\A\d{16}\Z", text) for text in span_texts
    )


def test_handles_edge_case_rows(spark, odd_docs, no_docs, scanner):
    assert odd_docs.where(~scanner.redact().eqNullSafe(odd_docs.text)).isEmpty()
    assert no_docs.select(scanner.spans()).collect() == []
    long_tokens_df = make_corpus_df(
        spark, f"{'a' * 500_000} {'7' * 500_000} 1.2.3.4 x@y.z"
    )
    assert long_tokens_df.select(scanner.redact()).first()[0].endswith("7 [IP] [EMAIL]")
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    for rows in (
        [],
        [(None, None), ("no spans", [{"kind": None, "start": 0, "end": 2}])],
    ):
        assert (
            list(
                SpanTagger.fit(make_df(spark, rows, schema)).tag(["Dr. Ada Quill", ""])
            )
            == []
        )
