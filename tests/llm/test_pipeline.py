"""End-to-end tests for the corpus pipeline, from documents to packed sequences."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, length, lit, raise_error

import corpus_pipeline
from spendlake.llm.corpus import read_documents
from spendlake.llm.tokens import Tokenizer
from spendlake.sources.dataset import resolve_table_path
from spendlake.workspace import materialize
from tests.llm.support import assert_extra_columns_unchanged
from tests.support import values


def compute_pipeline_outputs(spark, docs: DataFrame, data_dir: str) -> list[DataFrame]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir), name)
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_produces_expected_output(spark, training_dir):
    docs = read_documents(spark, training_dir)
    labels = spark.read.parquet(resolve_table_path(training_dir, "labels"))
    filtered, deduped, redacted, mixed, packed = compute_pipeline_outputs(
        spark, docs, training_dir
    )

    retention_df = labels.join(
        filtered.select("doc_id", lit(1).alias("kept")), "doc_id", "left"
    ).fillna(0, "kept")
    retention_by_quality = dict(retention_df.groupBy("quality").avg("kept").collect())
    assert retention_by_quality[1] > 0.98 and retention_by_quality[0] < 0.1
    assert (
        deduped.select("text").distinct().count()
        == deduped.count()
        < filtered.select("text").distinct().count()
    )
    assert (
        redacted.count() == deduped.count()
        and not deduped.where(col("text").contains("@")).isEmpty()
    )
    assert redacted.where(
        col("text").contains("@") | (length("text") != col("n_chars"))
    ).isEmpty()
    assert (
        mixed.subtract(redacted).isEmpty()
        and 0.85 < mixed.count() / redacted.count() < 0.95
    )
    assert values(packed.where("doc_offset = 0"), "doc_id") == values(mixed, "doc_id")
    assert values(corpus_pipeline.run(spark, training_dir), *packed.columns) == values(
        packed, *packed.columns
    )


def test_each_stage_handles_edge_case_rows(spark, odd_docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, odd_docs, data_dir), name)
        assert result.dtypes == odd_docs.dtypes
        assert_extra_columns_unchanged(result)
    packed = corpus_pipeline.pack_sequences(spark, odd_docs, data_dir)
    assert values(packed.where("doc_offset = 0"), "doc_id") == values(
        odd_docs, "doc_id"
    )


def test_empty_input_produces_empty_outputs(spark, no_docs, data_dir):
    assert all(
        result.isEmpty()
        for result in compute_pipeline_outputs(spark, no_docs, data_dir)
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error("cut off").cast("string"))

    def inject_failures(*stage_names: str) -> None:
        patched_stages = [
            (name, failing_stage if name in stage_names else stage)
            for name, stage in original_stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)

    original_stages = corpus_pipeline.STAGES
    output_dir = str(tmp_path / "training")
    inject_failures("pii")
    with pytest.raises(Exception, match="cut off"):
        corpus_pipeline.build_training_set(spark, data_dir, output_dir)
    with pytest.raises(FileExistsError, match="resume"):
        corpus_pipeline.build_training_set(spark, data_dir, output_dir)

    inject_failures("quality_classifier", "near_dedup")
    corpus_pipeline.main([data_dir, output_dir, "--resume"], spark)
    mixed, sequences = (
        spark.read.parquet(f"{output_dir}/{name}") for name in ("mixing", "sequences")
    )
    pieces = sequences.select(
        inline(arrays_zip("doc_ids", "piece_lengths")).alias("doc_id", "tokens")
    )
    token_counts = mixed.select("doc_id", Tokenizer.load(spark).count().alias("tokens"))
    actual, expected = (
        dict(df.groupBy("doc_id").sum("tokens").collect())
        for df in (pieces, token_counts)
    )
    assert actual == expected != {}
    assert f"packing: {sequences.count()} sequences" in capsys.readouterr().out
