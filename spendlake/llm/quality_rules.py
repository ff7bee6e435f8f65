"""Quality filtering by weak supervision, using only built-in Spark functions.

Each rule votes good or bad on a document, or abstains. Rules need no manual weights: expectation-maximisation
estimates their accuracies from their agreement across the corpus (Dawid and Skene 1979; Ratner et al. 2016).
Documents are filtered on their posterior probability of being good, so one that fails a single rule can still pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from spendlake.functions.numbers import safe_divide

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Each rule has a prior of 7 correct votes out of 10. This breaks the symmetry between the good and bad classes.
_PRIOR_ACCURACY = 0.7
_PRIOR_VOTES = 10
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule that votes bad or good where that condition holds, and abstains if both are false or null."""
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default rules for prose, defined on the columns added by ``text_signals.with_signals``."""

    def per_word(count_col: str) -> Column:
        return try_divide(count_col, "n_words")

    avg_word_length = per_word("word_chars")
    plain_ratio = per_word("n_plain_words")
    common_ratio = per_word("n_common_words")
    distinct_ratio = per_word("n_distinct_words")
    sentence_ratio = per_word("n_sentence_ends")
    uppercase_ratio = safe_divide("n_capitals", "word_chars")
    is_long = col("n_words") >= 50
    return {
        "word_length": vote(
            good=avg_word_length.between(4, 7), bad=~avg_word_length.between(2.5, 10)
        ),
        "plain_words": vote(good=plain_ratio >= 0.9, bad=plain_ratio < 0.6),
        "common_words": vote(
            good=common_ratio.between(0.1, 0.6),
            bad=is_long & ~common_ratio.between(0.03, 0.75),
        ),
        "sentences": vote(
            good=sentence_ratio.between(0.03, 0.25),
            bad=is_long & ~sentence_ratio.between(0.005, 0.4),
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "capitals": vote(bad=uppercase_ratio > 0.4),
        "variety": vote(bad=distinct_ratio < 0.15),
        "duplicate_lines": vote(bad=safe_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=per_word("n_repeat_words") > 0.5),
    }


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, rules: Mapping[str, Column]) -> Self:
        """Estimate the class prior and rule accuracies from the votes on all rows. Accuracies are floored at 0.5.

        The estimate needs only the row count per vote combination, which Spark aggregates. There are at most
        3 ** len(rules) combinations, regardless of corpus size.
        """
        vote_counts = (
            df.groupBy(array(*rules.values()).alias("votes")).count().collect()
        )
        sorted_counts = sorted((votes, count) for votes, count in vote_counts)
        model = cls(0.5, dict.fromkeys(rules, _PRIOR_ACCURACY))
        for _ in range(_MAX_ITERATIONS):
            model, previous_model = model._improved(sorted_counts), model
            if (
                math.dist(model._parameters(), previous_model._parameters())
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, rules: Mapping[str, Column]) -> Column:
        """Return the probability that a row is good given its votes, or ``good_share`` if all rules abstain."""
        weighted_votes = (
            rules[name] * _log_odds(accuracy)
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(_log_odds(self.good_share)))))

    def _parameters(self) -> list[float]:
        return [self.good_share, *self.accuracies.values()]

    def _improved(self, vote_counts: Sequence[tuple[list[int], int]]) -> Self:
        """Run one expectation-maximisation step and return the updated model."""
        prior, *weights = map(_log_odds, self._parameters())
        good_rows, total_rows = 1.0, 2.0
        correct_votes = dict.fromkeys(self.accuracies, _PRIOR_ACCURACY * _PRIOR_VOTES)
        total_votes = dict.fromkeys(self.accuracies, _PRIOR_VOTES)
        for votes, count in vote_counts:
            p_good = (
                1
                + math.tanh(
                    (
                        prior
                        + sum(label * weight for label, weight in zip(votes, weights))
                    )
                    / 2
                )
            ) / 2
            good_rows = good_rows + count * p_good
            total_rows = total_rows + count
            for name, label in zip(self.accuracies, votes):
                if label != ABSTAIN:
                    correct_votes[name] += count * (
                        p_good if label == GOOD else 1 - p_good
                    )
                    total_votes[name] += count
        return type(self)(
            good_rows / total_rows,
            {
                name: max(correct_votes[name] / total_votes[name], 0.5)
                for name in total_votes
            },
        )


def apply_quality_rules(
    signals: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``quality_probability`` and ``kept`` columns to a DataFrame of text signals.

    A document fails the base check if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or over
    ``MAX_REPEATED_PERCENT`` percent of its words in repeated phrases. It is kept if it passes and its probability is at
    least ``min_probability``. Every row, including duplicates, is counted and scored individually; no ID is required.

    ``signals`` is read twice, so materialize it first.
    """
    rules = rules or default_rules()
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        signals.withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)
        .withColumn(
            "quality_probability", LabelModel.fit(signals, rules).posterior(rules)
        )
        .withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        )
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
