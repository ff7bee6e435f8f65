"""Multiplicative rate model: a base rate times one factor per feature value.

Terms are fitted sequentially. A value's factor is the ratio of its observed outcome to the outcome predicted by
earlier terms, shrunk toward 1 by a prior. Rare values therefore stay close to their channel's rate, and unseen values
get a factor of exactly 1. Each term is stored as a table, so the model scales with the number of campaigns.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spendlake.functions.measures import sum_columns
from spendlake.functions.numbers import safe_divide
from spendlake.scaling.joins import lookup
from spendlake.sources.location import HadoopPath
from spendlake.sources.publish import replacing
from spendlake.workspace import temporary_copy, materialize_to_parquet


@dataclass(frozen=True)
class Term:
    """A model term: its grouping keys and its prior strength, in units of the outcome."""

    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class FactorModel:
    """A fitted model. Each DataFrame in ``factors`` has one term's key columns and a ``factor`` column."""

    base_rate: float
    factors: tuple[DataFrame, ...] = ()

    @classmethod
    def train(cls, examples: DataFrame, terms: Sequence[Term], path: str) -> None:
        """Fit to rows with ``outcome``, ``exposure`` and the terms' columns, and save the model at ``path``."""
        feature_cols = list(dict.fromkeys(key for term in terms for key in term.keys))
        aggregated = examples.groupBy(feature_cols).agg(
            *sum_columns("outcome", "exposure")
        )
        with temporary_copy(aggregated, "model-cells") as cells, replacing(
            examples.sparkSession, path
        ) as staging_dir:
            model = cls(
                cells.agg(safe_divide(F.sum("outcome"), F.sum("exposure"))).first()[0]
            )
            (staging_dir / "base-rate.json").write_text(
                json.dumps({"rate": model.base_rate})
            )
            for index, term in enumerate(terms):
                model = model._with_term(
                    term, cells, str(staging_dir / f"term-{index}")
                )

    def _with_term(self, term: Term, cells: DataFrame, output_path: str) -> Self:
        factor = (F.sum("outcome") + term.prior) / (
            F.sum(col("rate") * col("exposure")) + term.prior
        )
        factors = self.with_rate(cells).groupBy(*term.keys).agg(factor.alias("factor"))
        return replace(
            self, factors=(*self.factors, materialize_to_parquet(factors, output_path))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by ``train``."""
        (base_rate,) = (
            spark.read.schema("rate double").json(f"{path}/base-rate.json").first()
        )
        term_dirs = [
            name
            for name in HadoopPath.of(spark, path).entries()
            if name.startswith("term-")
        ]
        return cls(
            base_rate, tuple(spark.read.parquet(f"{path}/{name}") for name in term_dirs)
        )

    def with_rate(self, df: DataFrame) -> DataFrame:
        """Add the expected outcome per unit of exposure as ``rate``. It is never null."""
        scored = df.withColumn("rate", lit(self.base_rate))
        for factors in self.factors:
            scored = lookup(scored, factors, factors.drop("factor").columns, "left")
            scored = scored.withColumn(
                "rate", col("rate") * coalesce("factor", lit(1.0))
            ).drop("factor")
        return scored
