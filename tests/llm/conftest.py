import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    folder = str(tmp_path_factory.mktemp("odd") / "documents")
    make_documents_df(spark, make_edge_case_rows()).repartition(2).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
