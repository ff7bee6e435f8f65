"""Tests for the quality classifier: held-out accuracy, calibration, and scores that depend only on the text."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from spendlake.llm.network import MLPClassifier, fit_temperature
from spendlake.llm.quality_classifier import QualityClassifier
from spendlake.llm.queries import quality_scores
from spendlake.llm.texts import TextBuffer
from spendlake.llm.word_vectors import WordVectors
from spendlake.sources.dataset import resolve_table_path
from tests.llm.support import (
    REPEATED_ID,
    assert_extra_columns_unchanged,
    make_corpus_df,
    generate_text,
)
from tests.support import make_df, values

LABELS_SCHEMA = "doc_id bigint, label int"


def test_classifier_is_accurate_on_held_out_documents(spark, training_dir):
    labels = spark.read.parquet(resolve_table_path(training_dir, "labels"))
    held_out = (
        quality_scores(spark, training_dir).where("held_out").join(labels, "doc_id")
    )
    is_correct = col("predicted") == col("quality")
    error = col("score") - col("quality")
    accuracy, brier_score = held_out.agg(
        avg(is_correct.cast("int")), avg(error * error)
    ).first()
    assert accuracy >= 0.95 and brier_score <= 0.03


def test_words_with_same_context_have_similar_vectors(spark):
    texts = [
        f"{before} {word} {after}"
        for word in ("cat", "dog")
        for before, after in (("a", "ran"), ("my", "sat"))
    ]
    vectors = WordVectors.learn(
        make_corpus_df(spark, *texts, "pay tax now", "low tax rate")
    )
    cat, dog, tax = vectors.pool(TextBuffer.of(pa.array(["cat", "dog", "tax"])))[:, :32]
    assert cat @ dog > cat @ tax + 0.3


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    model = MLPClassifier.fit(points[:2_000], labels[:2_000])
    assert ((model.probabilities(points[2_000:]) > 0.5) == labels[2_000:]).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_model_fit_on_capped_sample_is_independent_of_partitioning(spark):
    docs = make_corpus_df(
        spark,
        *(
            generate_text(80, n).upper() if n % 3 == 0 else generate_text(80, n)
            for n in range(90)
        ),
    )
    labels = make_df(spark, [(n, int(n % 3 > 0)) for n in range(200)], LABELS_SCHEMA)
    model_a, model_b = (
        QualityClassifier.fit(docs.repartition(n), labels, max_training_rows=40)
        for n in (1, 5)
    )
    restored_b = pickle.loads(pickle.dumps(model_b))
    assert docs.where(model_a.score() != restored_b.score()).isEmpty()
    assert values(model_a.keep_good(docs), "doc_id") == [
        (n,) for n in range(90) if n % 3
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    labels = make_df(
        spark,
        [
            (1, 0),
            (2, 1),
            (2, 0),
            (4, None),
            (None, 1),
            (3, 7),
            (REPEATED_ID, 1),
            (99, 1),
        ],
        LABELS_SCHEMA,
    )
    classifier = QualityClassifier.fit(odd_docs, labels)
    scores = dict(
        values(odd_docs.withColumn("score", classifier.score()), "doc_id", "score")
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[1] == scores[2] == scores[3] < 0.3 < scores[REPEATED_ID] == scores[7]
    assert_extra_columns_unchanged(classifier.keep_good(odd_docs))

    untrained = QualityClassifier.fit(no_docs, labels)
    assert odd_docs.select(untrained.score()).distinct().collect() == [(0.5,)]
    assert untrained.keep_good(no_docs).isEmpty()
