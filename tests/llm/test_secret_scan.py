"""Tests for guess cost estimation and secret scanning. All passwords and keys are synthetic."""

import random
import re
from functools import cache

import pytest

from spendlake.llm.guess_cost import (
    SEGMENT_BITS,
    brute_force_bits,
    find_min_cost_segmentation,
    guess_bits,
    find_pattern_matches,
)
from spendlake.llm.secret_scan import PATTERN_KINDS, SecretScanner, get_frequent_words
from spendlake.llm.spans import format_spans, filter_spans_by_kind
from tests.llm.support import make_corpus_df, generate_text
from tests.support import collect_records, values

SCANNER = SecretScanner.knowing(["correct", "horse"])


def plain_matches(text: str) -> str:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", match)
        for match in re.finditer(assign_regex, text, re.I | re.ASCII)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda hit: hit[1].start())
    )


@pytest.mark.parametrize(
    ("value", "parts"),
    [
        ("Summer2024!", [("word", "Summer"), ("date", "2024"), ("brute", "!")]),
        ("p@ssw0rd13.04.1987", [("word", "p@ssw0rd"), ("date", "13.04.1987")]),
        ("zxcvbnm", [("walk", "zxcvbnm")]),
        ("horsehorsehorse", [("repeat", "horsehorsehorse")]),
        ("K8#vlmnopqrs", [("brute", "K8#v"), ("sequence", "lmnopqrs")]),
        ("", []),
    ],
)
def test_segments_value_into_expected_patterns(value, parts):
    assert [
        (seg.kind, value[seg.start : seg.end])
        for seg in find_min_cost_segmentation(value, SCANNER.word_ranks)
    ] == parts


@pytest.mark.parametrize("seed", range(40))
def test_segmentation_has_minimum_cost(seed):
    fragments = [
        "pass",
        "word",
        "Horse",
        "1999",
        "0413",
        "qwer",
        "ty",
        "aa",
        "abc",
        "_",
        "Z",
        "7",
        "İ",
    ]
    value = "".join(random.Random(seed).choices(fragments, k=5))
    matches = list(find_pattern_matches(value, SCANNER.word_ranks))

    @cache
    def min_cost_from(start: int) -> float:
        candidates = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        candidates += [
            (match.end, match.bits) for match in matches if match.start == start
        ]
        return min(
            (bits + SEGMENT_BITS + min_cost_from(end) for end, bits in candidates),
            default=0,
        )

    assert guess_bits(
        find_min_cost_segmentation(value, SCANNER.word_ranks)
    ) == pytest.approx(min_cost_from(0))


def test_fixed_patterns_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789ab", "QWERTY12", "secret="]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)]
    spans_df = make_corpus_df(spark, *texts).withColumn(
        "spans", format_spans(filter_spans_by_kind(SCANNER.findings(), *PATTERN_KINDS))
    )
    assert values(spans_df, "doc_id", "spans") == list(
        enumerate(map(plain_matches, texts))
    )


def test_guess_cost_distinguishes_credentials_from_placeholders(spark):
    secrets = {
        "db_pwd: 'x7#Lq!9z@R'": "x7#Lq!9z@R",
        "postgres://app:Summer2024!@db/main": "Summer2024!",
        "run --password kD93$mQp1 now": "kD93$mQp1",
        "é the password is Tr0ub4dor&3.": "Tr0ub4dor&3",
    }
    non_secrets = [
        "pwd = changeme",
        "pwd: ********",
        "pwd=${DB_PWD}",
        "pwd = read_key()",
        "pwd: your_password_here",
    ]
    non_secrets += ["the secret is patience", "passphrase: correct_horse"]
    texts = [*secrets, *non_secrets]
    rows = collect_records(
        make_corpus_df(spark, *texts).withColumn(
            "found", filter_spans_by_kind(SCANNER.findings(), "credential")
        ),
        "doc_id",
    )
    assert {
        row["text"]: row["text"][span["start"] : span["end"]]
        for row in rows
        for span in row["found"]
    } == secrets


def test_frequent_words_are_ranked_by_corpus_frequency(spark):
    docs = make_corpus_df(
        spark,
        "Über über, ÜBER. über zebra apple",
        None,
        "zebra apple (zebra) apple k3y k3y k3y once",
    )
    assert get_frequent_words(docs) == [
        "über",
        "apple",
        "zebra",
    ] and get_frequent_words(docs, 1) == ["über"]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    assert odd_docs.where(~SCANNER.redact().eqNullSafe(odd_docs.text)).isEmpty()
    assert (
        get_frequent_words(no_docs) == []
        and no_docs.select(SCANNER.findings()).collect() == []
    )
    long_text_df = make_corpus_df(
        spark, f"{generate_text(200_000)} token = '{'3fa9' * 1_000_000}' end"
    )
    assert long_text_df.select(SCANNER.redact()).first()[0].endswith(" [ASSIGN]' end")
