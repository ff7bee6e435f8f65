"""Tests for text signals (against a Python reference) and the label model (on votes with known accuracies)."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from spendlake.llm.quality_rules import LabelModel, apply_quality_rules
from spendlake.llm.queries import rule_verdicts
from spendlake.llm.text_signals import with_signals
from spendlake.sources.dataset import resolve_table_path
from spendlake.workspace import materialize
from tests.llm.support import (
    LONG_ID,
    REPEATED_ID,
    assert_extra_columns_unchanged,
    make_corpus_df,
    generate_text,
)
from tests.support import make_df, get_physical_plan, values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_without_python_udfs_or_shuffles(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "\r\n",
        "\x0b",
        "😀",
        " ",
        "\x85",
        "#",
        "<|>",
        "\x00",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 15)], k=rng.randrange(70)))
        for _ in range(500)
    ]
    signals = with_signals(materialize(make_corpus_df(spark, *texts), "texts"))
    assert values(signals, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_counts(text)) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(signals))


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = {"sharp": 0.95, "fair": 0.8, "weak": 0.65, "weaker": 0.6, "noise": 0.5}
    rows = []
    for _ in range(20_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        )
        rows.append((true_label, *(vote * (rng.random() < 0.8) for vote in votes)))
    votes = make_df(
        spark, rows, ", ".join(f"{name} int" for name in ["truth", *accuracies])
    )
    rules = {name: col(name) for name in accuracies}
    model = LabelModel.fit(votes, rules)
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)

    def compute_accuracy(prediction):
        return avg((prediction == (col("truth") == 1)).cast("int"))

    predictions = model.posterior(rules) > 0.5, sum(rules.values()) >= 0
    model_accuracy, majority_vote_accuracy = votes.agg(
        *map(compute_accuracy, predictions)
    ).first()
    assert model_accuracy > majority_vote_accuracy + 0.04


def test_keeps_document_failing_one_rule_and_drops_document_failing_several(spark):
    marked_up, junk = generate_text(200, "a") + " " + "#" * 30, generate_text(
        200, "b"
    ).replace(" ", "$$$ ")
    docs = make_corpus_df(
        spark,
        marked_up,
        junk,
        generate_text(9),
        generate_text(10),
        generate_text(30) * 2,
        *(generate_text(100, n) for n in range(40)),
    )
    results = values(
        apply_quality_rules(with_signals(docs)), "doc_id", "base_failed", "kept"
    )[:5]
    assert results == [
        (0, False, True),
        (1, False, False),
        (2, True, False),
        (3, False, True),
        (4, True, False),
    ]


def test_rule_verdicts_agree_with_unseen_labels(spark, training_dir):
    labelled = rule_verdicts(spark, training_dir).join(
        spark.read.parquet(resolve_table_path(training_dir, "labels")), "doc_id"
    )
    retention = dict(
        labelled.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert retention[1] > 0.98 and retention[0] < 0.1


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = apply_quality_rules(
        materialize(
            with_signals(odd_docs.withColumn("kept", lit("replaced"))), "signals"
        )
    )
    assert values(result.where("kept"), "doc_id") == [
        (LONG_ID,),
        (REPEATED_ID,),
        (REPEATED_ID,),
        (7,),
        (None,),
    ]
    assert (
        values(result.where("doc_id BETWEEN 1 AND 3"), *COUNT_COLUMNS, "base_failed")
        == [(0, 0, 0, 0, 0, True)] * 3
    )
    assert_extra_columns_unchanged(result)
    assert apply_quality_rules(with_signals(no_docs)).isEmpty()
