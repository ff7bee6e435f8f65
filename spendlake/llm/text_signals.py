"""Text statistics used by the quality rules, computed with built-in functions only and no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendlake.llm.frames import evaluate_once, with_struct_fields

PHRASE_WORDS = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PLAIN_WORD_PATTERN = (
    r"""(?<!\S)["'(¿¡]?+\p{L}[\p{L}\p{M}'’-]*+["')]?+[.,;:!?]?+(?!\S)"""
)
_SENTENCE_END_PATTERN = r"[.!?](?<=[^.!?\s].)(?!\S)"

# Common English, German, French and Spanish stop words.
COMMON_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "for",
        "it",
        "with",
        "as",
        "was",
        "on",
        "be",
    ),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "ist",
        "im",
        "dem",
        "nicht",
        "ein",
        "eine",
    ),
    *(
        "de",
        "la",
        "le",
        "et",
        "les",
        "des",
        "en",
        "un",
        "du",
        "une",
        "que",
        "est",
        "pour",
        "dans",
    ),
    *("el", "y", "los", "del", "se", "las", "por", "para", "con", "una", "no"),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add bigint quality signals computed over the full ``text``. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_plain_words`` (letters with optional standard punctuation) and ``n_common_words`` (words in ``COMMON_WORDS``)
    - ``n_symbols`` (characters in ``#*$%&|<>``), ``n_capitals`` and ``n_sentence_ends``
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
    - ``n_repeat_words`` (words covered by a repeated 5-gram, including its first occurrence)
    """
    text = coalesce("text", lit(""))
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )

    def build_signals(words: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_plain_words": regexp_count(text, lit(_PLAIN_WORD_PATTERN)),
            "n_common_words": size(
                F.filter(words, lambda word: word.isin(*COMMON_WORDS))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_sentence_ends": regexp_count(text, lit(_SENTENCE_END_PATTERN)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in signals.items())
        )

    return with_struct_fields(
        docs,
        evaluate_once(
            all_words,
            lambda words: evaluate_once(
                non_blank_lines, lambda lines: build_signals(words, lines)
            ),
        ),
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count words in repeated n-grams by sorting them. Most texts have no duplicate n-gram hash and skip the sort."""
    num_ngrams = size(words) - (PHRASE_WORDS - 1)
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                get(sorted_ngrams, index - 1)["phrase"],
                get(sorted_ngrams, index + 1)["phrase"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(sorted_starts, index - 1), lit(PHRASE_WORDS))

        return aggregate(
            transform(sorted_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        ),
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
