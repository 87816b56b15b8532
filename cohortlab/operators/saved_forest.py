"""A fitted forest together with its preprocessing, which scores raw feature rows in later runs.

A saved forest is a folder: the rows that gaps are filled from, the category levels, means
and deviations as JSON, and the MLlib model. Loading it needs nothing else and refits nothing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import prepare as prep
from cohortlab.operators.models import score_model
from cohortlab.session import checkpoint


def columns_with_nulls(df: DataFrame, cols: Sequence[str]) -> list[str]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if row[f"m{i}"] > 0]


@dataclass
class Preprocessing:
    """Levels of the encoded columns, feature names in order, and mean and deviation of each."""

    levels: dict[str, list[str]]
    columns: list[str]
    scales: dict[str, list[float | None]]


@dataclass
class ScoringForest:
    """A forest that scores raw feature rows, with ``donors``, the encoded rows that fill gaps.

    ``key`` is the whole-number column that tells rows apart.
    """

    steps: Preprocessing
    donors: DataFrame
    model: PipelineModel
    key: str = "icustay_id"

    def save(self, path: str) -> None:
        spark = self.donors.sparkSession
        self.donors.write.parquet(f"{path}/donors")
        steps = json.dumps({"key": self.key, **asdict(self.steps)})
        spark.createDataFrame([(steps,)], "value string").coalesce(1).write.text(f"{path}/steps")
        self.model.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringForest:
        steps = json.loads(spark.read.text(f"{path}/steps").first()["value"])
        key = steps.pop("key")
        return cls(Preprocessing(**steps), spark.read.parquet(f"{path}/donors"), PipelineModel.load(f"{path}/model"), key)

    @property
    def inputs(self) -> list[str]:
        """Columns that rows to score must have, beside the key."""
        indicators = set(prep.one_hot_names(self.steps.levels))
        return [*(c for c in self.steps.columns if c not in indicators), *self.steps.levels]

    def score(self, features: DataFrame) -> DataFrame:
        """Key, probability of class 1 and prediction for each feature row, whatever other rows there are.

        Gaps are filled from the nearest donors and unseen categories count as none.
        """
        key, columns, levels = self.key, self.steps.columns, self.steps.levels
        encoded = prep.apply_one_hot(features.select(key, *self.inputs), levels)
        # A row may be among the donors as well, so the two kinds get keys of their own.
        new = encoded.select((F.col(key) * 2).alias(key), *[F.col(c).cast("double").alias(c) for c in columns])
        known = self.donors.select((F.col(key) * 2 + 1).alias(key), *[F.col(c).cast("double").alias(c) for c in columns])
        new, gaps = checkpoint(new), []
        if not new.isEmpty():
            gaps = columns_with_nulls(new, columns)
        if gaps:
            filled = prep.knn_impute(new.unionByName(known), key, columns, gaps, k=5, donor_keys=known.select(key))
            new = filled.where(F.col(key) % 2 == 0)
        scaled = prep.apply_standardizer(new, {c: tuple(s) for c, s in self.steps.scales.items()})
        scored = score_model(self.model, scaled.withColumn("no label", F.lit(0)), key, "no label", "")
        return scored.select((F.col(key) / 2).cast("long").alias(key), "score", "prediction")
