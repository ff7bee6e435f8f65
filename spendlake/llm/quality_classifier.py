"""Document quality classifier: a calibrated two-layer network over pooled random-indexing word vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from spendlake.llm.arrays import to_list_array
from spendlake.llm.network import MLPClassifier
from spendlake.llm.texts import TextBuffer, map_texts
from spendlake.llm.word_vectors import POOLED_FEATURES, WordVectors

MIN_SCORE = 0.3

# Round off floating-point noise from matrix multiplication, which can vary with a row's position in its batch.
_SCORE_DIGITS = 9


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents using only their text. The model is picklable and a few megabytes for any corpus size."""

    vectors: WordVectors
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 20_000,
        seed: int = 0,
    ) -> Self:
        """Train word vectors on all ``docs``, and the network on at most ``max_training_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label``: 1 for good, 0 for bad. Other labels, nulls and unmatched IDs are
        ignored, and conflicting labels resolve to bad. The network's training rows are deduplicated. If either class
        has no examples, all texts get the same score. The sample and the model do not depend on the partitioning.
        """
        vectors = WordVectors.learn(docs)
        sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
        doc_labels = (
            labels.where(col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        sample = (
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sample_order)
            .limit(max_training_rows)
        )
        embedding = map_texts(
            lambda texts: to_list_array(vectors.pool(TextBuffer.of(texts))),
            "array<float>",
            "text",
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sample), "doc_id")
            .select("doc_id", "label", embedding.alias("features"))
            .groupBy("doc_id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, POOLED_FEATURES)
        )
        return cls(
            vectors, MLPClassifier.fit(features, examples["label"].to_numpy(), seed)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. Identical texts get equal scores; null is treated as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.round(
                    self.network.probabilities(self.vectors.pool(TextBuffer.of(texts))),
                    _SCORE_DIGITS,
                )
            )

        return map_texts(score_batch, "double", text)

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged and without a shuffle."""
        return docs.where(self.score() >= min_score)
