"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "value",
    "count",
    "_key",
    "_value",
    "_record",
    "_spans",
    "_class",
    "_plan",
    "_stripe",
    "a.b",
)

LONG_ID, REPEATED_ID = 5, 6


def generate_text(num_words: int, seed: object = 0) -> str:
    """Generate sentences of random words mixed with stop words."""
    rng, parts = random.Random(str(seed)), []
    for _ in range(num_words):
        rare_word = "".join(
            rng.choices(string.ascii_lowercase + "éß", k=rng.randint(3, 9))
        )
        word = rng.choice(
            [rare_word, rare_word, rng.choice(["the", "of", "and", "to", "in"])]
        )
        is_sentence_start = not parts or "." in parts[-1]
        parts.append(
            (word.capitalize() if is_sentence_start else word)
            + rng.choices([" ", ". ", ".\n"], [45, 4, 1])[0]
        )
    return "".join(parts).rstrip()


def make_corpus_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate rows and texts."""
    typical_text = generate_text(120, "usual")
    return [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \n\t", "en", "web", 3),
        (4, "one", None, "books", None),
        (LONG_ID, generate_text(250_000, "long"), "en", "books", 1),
        (REPEATED_ID, typical_text, "de", "web", 1),
        (REPEATED_ID, typical_text, "de", "web", 1),
        (7, typical_text, "de", None, 1),
        (None, generate_text(60, "nameless"), "fr", "web", 1),
        (-8, "😀 naïve café \x00 end", "fr", "web", 1),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the full document schema, plus extra columns that test for name collisions."""
    docs_df = make_df(
        spark,
        rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs_df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_extra_columns_unchanged(result_df: DataFrame) -> None:
    distinct_rows = (
        result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [set(row) for row in distinct_rows] == [{"mine"}]


def shingles(text: str | None, width: int = 5) -> list[tuple]:
    words = (text or "").encode().split()
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    ]


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)
