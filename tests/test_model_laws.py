"""Laws of the learned outputs: counts, determinism, and metrics that follow from the scores."""

import numpy as np
import pytest
from cohortlab.plans import training as jobs
from cohortlab.plans.cohort import feature_table
from cohortlab.sources.tables import SourceTables


def test_forest_scores_one_row_per_held_out_stay_and_repeat(spark, sf01):
    a = jobs.random_forest_classifier(spark, sf01).toPandas().sort_values("icustay_id").reset_index(drop=True)
    b = jobs.random_forest_classifier(spark, sf01).toPandas().sort_values("icustay_id").reset_index(drop=True)
    feats = feature_table(spark, sf01).select("icustay_id")
    held = feats.join(SourceTables(spark, sf01).model_scores.select("icustay_id"), "icustay_id", "left_semi")
    assert sorted(a.icustay_id) == sorted(r.icustay_id for r in held.collect())
    assert a.icustay_id.is_unique
    assert ((a.score >= 0) & (a.score <= 1)).all()
    assert (a.prediction == (a.score > 0.5).astype(int)).all()
    np.testing.assert_array_equal(a.score.to_numpy(), b.score.to_numpy())


def test_smote_output_balances_the_training_split(spark, sf01):
    out = jobs.smote_oversample(spark, sf01).toPandas()
    split = jobs.stratified_split(spark, sf01).toPandas()
    train = split[split.split == "train"]
    counts = train.aki_flag.value_counts()
    originals = out[out.kind == "original"]
    assert sorted(originals.icustay_id) == sorted(train.icustay_id)
    synthetic = out[out.kind == "synthetic"]
    assert len(synthetic) == counts.max() - counts.min()
    assert (synthetic.aki_flag == counts.idxmin()).all()
    assert set(synthetic.icustay_id) <= set(train[train.aki_flag == counts.idxmin()].icustay_id)
    assert out.aki_flag.value_counts().nunique() == 1
