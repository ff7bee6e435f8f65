"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages but the last preserve the input columns, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from spendlake.llm.corpus import read_documents, read_training_labels
from spendlake.llm.mixing import Mixture
from spendlake.llm.near_duplicates import NearDuplicates
from spendlake.llm.packing import plan_packing, pack_texts
from spendlake.llm.pii import PiiScanner
from spendlake.llm.pii_examples import generate_training_examples
from spendlake.llm.quality_classifier import QualityClassifier
from spendlake.llm.queries import BUDGET_SHARE
from spendlake.llm.span_tagger import SpanTagger
from spendlake.llm.tokens import Tokenizer
from spendlake.session import build_session
from spendlake.sources.location import HadoopPath
from spendlake.sources.result_tables import save_table
from spendlake.workspace import materialize, scratch_space


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty; without labels, all rows are kept."""
    return QualityClassifier.fit(docs, read_training_labels(spark, sf_dir)).keep_good(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster. Null-ID rows are kept."""
    return NearDuplicates().keep_one_per_class(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with ``[KIND]`` and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    scanner = PiiScanner(SpanTagger.fit(generate_training_examples(spark)))
    return docs.withColumn("text", scanner.redact()).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, emitting one row per draw. Null counts as its own source."""
    token_counts = docs.select(
        "doc_id", "source", Tokenizer.load(spark).count().alias("n_tokens")
    )
    nested_docs = docs.select("doc_id", "source", struct("*").alias("document"))
    return (
        Mixture.plan(token_counts, budget_share=BUDGET_SHARE)
        .draw(nested_docs)
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan sequence packing for every row, including duplicates. Null or empty text is one end-of-text token."""
    return plan_packing(
        docs.select("doc_id", Tokenizer.load(spark).count().alias("n_tokens"))
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    *preprocessing_stages, (last_name, last_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_space(spark, "corpus-pipeline") as materialize_stage:
        for _, stage in preprocessing_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def build_training_set(
    spark: SparkSession, data_dir: str, output: str, resume: bool = False
) -> DataFrame:
    """Write each stage's documents under ``output``, then write and return the token arrays as ``sequences``.

    A table becomes visible only once it is complete. With ``resume``, an interrupted run continues after the last
    saved table; the data directory must be unchanged. Otherwise, an existing ``output`` raises ``FileExistsError``.
    """
    if not resume and HadoopPath.of(spark, output).exists():
        raise FileExistsError(f"{output} exists: resume that run, or name a new folder")
    tokenizer = Tokenizer.load(spark)
    df = read_documents(spark, data_dir)
    for name, stage in [
        *STAGES[:-1],
        ("sequences", lambda _, docs, __: pack_texts(docs, tokenizer)),
    ]:
        path = f"{output}/{name}"
        is_saved = HadoopPath.of(spark, path).exists()
        df = (
            spark.read.parquet(path)
            if is_saved
            else save_table(stage(spark, df, data_dir), path)
        )
    return df


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Build a training set from the command line and print the row count of each output table."""
    parser = ArgumentParser(
        description="Filter, deduplicate, mask, mix and pack a corpus into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for each stage's documents and for the sequences"
    )
    parser.add_argument(
        "--resume", action="store_true", help="go on with a run that was cut off"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    try:
        sequences = build_training_set(spark, args.data_dir, args.output, args.resume)
    except FileExistsError as error:
        parser.error(str(error))
    for name, _ in STAGES[:-1]:
        print(
            f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} documents"
        )
    print(f"packing: {sequences.count()} sequences")


if __name__ == "__main__":
    main()
