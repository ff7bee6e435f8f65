"""Report queries that run each corpus operator over all documents in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    crc32,
    lit,
    log,
    octet_length,
    sha2,
)

from spendlake.llm import pii, secret_scan
from spendlake.llm.corpus import read_documents, is_held_out, read_training_labels
from spendlake.llm.mixing import Mixture
from spendlake.llm.near_duplicates import NearDuplicates
from spendlake.llm.packing import plan_packing
from spendlake.llm.pii_examples import generate_training_examples
from spendlake.llm.quality_classifier import MIN_SCORE, QualityClassifier
from spendlake.llm.quality_rules import apply_quality_rules
from spendlake.llm.repeats import remove_repeats
from spendlake.llm.sharding import KdTree, with_slots
from spendlake.llm.span_tagger import SpanTagger
from spendlake.llm.spans import format_spans, filter_spans_by_kind
from spendlake.llm.text_signals import with_signals
from spendlake.llm.texts import text_or_empty
from spendlake.llm.tokens import Tokenizer
from spendlake.workspace import materialize

BUDGET_SHARE = 0.9
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample documents across sources with a budget of 90% of corpus tokens. Returns one row per draw."""
    token_counts = read_documents(spark, data_dir).select(
        "doc_id", "source", Tokenizer.load(spark).count().alias("n_tokens")
    )
    sizes = materialize(token_counts, "token-counts")
    mixture = Mixture.plan(sizes, budget_share=BUDGET_SHARE)
    return mixture.draw(sizes).withColumn("exponent", lit(mixture.exponent))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and whether it passes the weighted vote of the quality rules."""
    signals = materialize(
        with_signals(read_documents(spark, data_dir).select("doc_id", "text")).drop(
            "text"
        ),
        "signals",
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(signals).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of similar byte size, split by language, size and checksum."""
    content = text_or_empty().cast("binary")
    size = (octet_length(content).cast("bigint") + RECORD_HEADER_BYTES).alias("size")
    metadata = read_documents(spark, data_dir).select(
        "doc_id", "lang", size, crc32(content).alias("text_crc32")
    )
    metadata = materialize(metadata, "metadata")
    tree = KdTree.fit(
        metadata, ["lang", log("size"), "text_crc32"], "size", shards=NUM_SHARDS
    )
    return with_slots(tree.assign(metadata)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets detected in each document and the strength of the weakest, in bits."""
    docs = read_documents(spark, data_dir)
    scanner = secret_scan.SecretScanner.knowing(secret_scan.get_frequent_words(docs))
    findings = docs.select("doc_id", scanner.findings().alias("found"))
    weakest_bits = array_min("found.bits").alias("weakest_bits")
    return findings.select(
        "doc_id", *_summarize_spans("found", secret_scan.PATTERN_KINDS), weakest_bits
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document by 200-byte substring deduplication, with and without keeping first copies."""

    def sum_span_bytes(spans: str) -> Column:
        return aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda total, span: total + span["end"] - span["start"],
        )

    return remove_repeats(read_documents(spark, data_dir), keep_first=False).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        sum_span_bytes("repeated_spans").alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_bytes("later_spans").alias("n_removed_keeping_first"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII detected in each document."""
    scanner = pii.PiiScanner(SpanTagger.fit(generate_training_examples(spark)))
    findings = read_documents(spark, data_dir).select(
        "doc_id", scanner.spans().alias("found")
    )
    return findings.select("doc_id", *_summarize_spans("found", pii.PATTERN_KINDS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document's tokens in training sequences of 512 to 8,192 tokens."""
    return plan_packing(
        read_documents(spark, data_dir).select(
            "doc_id", Tokenizer.load(spark).count().alias("n_tokens")
        )
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is kept as the representative."""
    classes = NearDuplicates().with_classes(read_documents(spark, data_dir))
    return classes.select(
        "doc_id", "class_id", (col("doc_id") == col("class_id")).alias("kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, using a classifier trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    classifier = QualityClassifier.fit(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def _summarize_spans(spans: str, pattern_kinds: Sequence[str]) -> list[Column]:
    """Build summary columns: a count per pattern kind, a digest of those spans, and a formatted list of all spans."""
    return [
        *(
            F.size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]
