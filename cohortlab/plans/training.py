"""Preparation, training and evaluation jobs on the model-ready feature table.

Preparation has this order: drop identifiers, one-hot encode the four
categorical features, fill missing values from the five nearest stays, z-score every
feature, split 80/20 with exact class quotas, and oversample the minority class of the
training set with SMOTE.  By default, imputation and scaling are fitted
on all rows before the split (``fit_on="all"``); ``fit_on="train"`` fits them on the
training rows only, which avoids leaking the test rows into the features.

The classifier jobs compare a class-weighted random forest, a class-weighted L2
logistic regression and a five-nearest-neighbour vote.  Test stays for the per-model
queries are the stays scored in ``model_scores``; the training job uses its own split.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics
from cohortlab.operators import models as mdl
from cohortlab.operators import prepare as prep
from cohortlab.operators.profile import numeric_columns, text_columns
from cohortlab.operators.ranking import rank_within
from cohortlab.operators.saved_forest import Preprocessing, ScoringForest, columns_with_nulls
from cohortlab.plans.cohort import feature_table
from cohortlab.plans.notebook import clean_and_label_wide
from cohortlab.session import at_once, checkpoint, new_run_dir
from cohortlab.sources.csv import infer_csv
from cohortlab.sources.tables import SourceTables

KEY, LABEL = "icustay_id", "aki_flag"
#: Row number and target of rows read from a CSV.
CSV_ROW, TARGET = "csv_row", "csv_target"
SEED = 42
#: Column of the class weights; the space keeps it apart from features.
WEIGHT = "class weight"
#: Names that preparing and scoring give to columns of their own.
TAKEN = ("kind", "draw", "row_id", "split", "fold", "features", "model", "label", "score", "prediction", "probability",
         "rawprediction")


def encode(features: DataFrame, key: str = KEY, label: str = LABEL) -> tuple[DataFrame, list[str], dict[str, list[str]]]:
    """Drop identifiers and the outcome, one-hot encode text; returns frame, feature names and levels."""
    kept = [key, label, *[c for c in features.columns if c not in (*prep.NON_FEATURES, key, label)]]
    levels = prep.fit_one_hot(features, [c for c in text_columns(features) if c in kept[2:]])
    encoded = prep.apply_one_hot(features.select(*kept), levels)
    return encoded, encoded.columns[2:], levels


def impute(encoded: DataFrame, feature_cols: list[str], donor_keys: DataFrame | None = None, key: str = KEY) -> DataFrame:
    """KNN-impute every feature column that has gaps; the result is checkpointed.

    ``donor_keys`` (a one-column frame of keys) limits the donors and fallback means to
    those rows, e.g. the training rows.
    """
    targets = columns_with_nulls(encoded, feature_cols)
    if not targets:
        return encoded
    return checkpoint(prep.knn_impute(encoded, key, feature_cols, targets, k=5, donor_keys=donor_keys))


@dataclass
class PreparedSets:
    """Outputs of the preparation job; ``train`` is oversampled, ``test`` is not."""

    feature_cols: list[str]
    steps: Preprocessing
    encoded: DataFrame
    imputed: DataFrame
    scaled: DataFrame
    split: DataFrame
    train: DataFrame
    test: DataFrame


def prepare(features: DataFrame, test_size: float = 0.2, seed: int = SEED, fit_on: str = "all",
            key: str = KEY, label: str = LABEL) -> PreparedSets:
    """Encode, impute, scale, split and oversample (see the module notes on ``fit_on``)."""
    encoded, feature_cols, levels = encode(checkpoint(features), key, label)
    split = checkpoint(prep.stratified_split(encoded.select(key, label), key, label, test_size, seed))
    if fit_on == "train":
        donor_keys = split.filter(F.col("split") == "train").select(key)
        fit_rows = encoded.join(donor_keys, key, "left_semi")
    elif fit_on == "all":
        donor_keys = None
        fit_rows = encoded
    else:
        raise ValueError("fit_on must be 'all' or 'train'")
    imputed = impute(encoded, feature_cols, donor_keys, key)
    stats = prep.fit_standardizer(imputed.join(fit_rows.select(key), key, "left_semi"), feature_cols)
    scaled = prep.apply_standardizer(imputed, stats)
    labelled = scaled.join(split.select(key, "split"), key, "inner")
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    oversampled = prep.smote(train, key, label, feature_cols, k=5, seed=seed, draw_col="draw")
    oversampled = checkpoint(rank_within(oversampled, [], ["kind", key, "draw"], "row_id"))
    steps = Preprocessing(levels, feature_cols, {c: list(s) for c, s in stats.items()})
    return PreparedSets(feature_cols, steps, encoded, imputed, scaled, split, oversampled, test)


class FeatureModels:
    """Lazy preparation shared by the per-query model jobs over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @cached_property
    def features(self) -> DataFrame:
        return checkpoint(feature_table(self.spark, self.source_dir))

    @cached_property
    def encoded(self) -> tuple[DataFrame, list[str]]:
        return encode(self.features)[:2]

    @cached_property
    def imputed(self) -> DataFrame:
        encoded, cols = self.encoded
        return impute(encoded, cols)

    @cached_property
    def numeric_scaled(self) -> DataFrame:
        """The seven numeric features after imputation, z-scored over all feature rows."""
        cols = list(prep.NUMERIC_FEATURES)
        base = self.imputed.select(KEY, LABEL, *cols)
        return prep.apply_standardizer(base, prep.fit_standardizer(base, cols))

    def held_out(self) -> tuple[DataFrame, DataFrame]:
        """Stays scored in ``model_scores`` form the test set; all other stays train."""
        scored = SourceTables(self.spark, self.source_dir).model_scores.select(KEY)
        data = self.numeric_scaled
        return data.join(scored, KEY, "left_anti"), data.join(scored, KEY, "left_semi")


# ---------------------------------------------------------------- preparation queries

def one_hot_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicators of gender, ethnicity, admission type and insurance, first level dropped, long form."""
    return prep.one_hot_long(feature_table(spark, source_dir), KEY, prep.CATEGORICAL_FEATURES)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population z-scores of the seven numeric features (NULL stays NULL)."""
    cols = list(prep.NUMERIC_FEATURES)
    base = feature_table(spark, source_dir).select(KEY, *cols)
    return prep.apply_standardizer(base, prep.fit_standardizer(base, cols))


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train/test assignment with exact per-class quotas for a 20% holdout."""
    base = feature_table(spark, source_dir).select(KEY, LABEL)
    return prep.stratified_split(base, KEY, LABEL, 0.2, SEED).select(KEY, LABEL, "split")


def balanced_class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row weight per AKI class that balances the classes."""
    return prep.balanced_class_weights(feature_table(spark, source_dir), LABEL)


def knn_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and coma score filled from the five most similar stays."""
    return FeatureModels(spark, source_dir).imputed.select(KEY, "weight_kg", "gcs_first")


def knn_impute_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight and coma score filled from five similar stays found through hashed buckets.

    Donor candidates are the stays sharing a random-projection bucket (over the complete
    features, in the units of the distance) with the stay; a stay that finds fewer than
    five donors there is searched exactly.  For feature tables too large for an
    all-pairs search.
    """
    encoded, cols = FeatureModels(spark, source_dir).encoded
    gaps = columns_with_nulls(encoded, cols)
    if not gaps:
        return encoded.select(KEY, "weight_kg", "gcs_first")
    complete = [c for c in cols if c not in gaps]
    filled = prep.knn_impute(encoded, KEY, cols, gaps, k=5, hash_cols=complete)
    return filled.select(KEY, "weight_kg", "gcs_first")


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows, shown on the seven numeric features."""
    sets = prepare(feature_table(spark, source_dir))
    return sets.train.select("kind", KEY, LABEL, *prep.NUMERIC_FEATURES)


def prepare_training_sets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The preprocessing job: both sets, written as Parquet, returned as one table.

    Columns: ``set`` ('train'/'test'), ``kind``, ``icustay_id``, ``aki_flag`` and the
    encoded, imputed and scaled features.
    """
    sets = prepare(feature_table(spark, source_dir))
    train = sets.train.select(F.lit("train").alias("set"), "kind", KEY, LABEL, *sets.feature_cols)
    test = sets.test.select(F.lit("test").alias("set"), F.lit("original").alias("kind"), KEY, LABEL,
                            *sets.feature_cols)
    out = (out_dir or new_run_dir(spark, "prepared")).rstrip("/")
    both = train.unionByName(test)
    both.write.parquet(f"{out}/training_sets")
    return spark.read.parquet(f"{out}/training_sets")


# ---------------------------------------------------------------- model queries

def knn_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-nearest-neighbour AKI vote for the held-out stays."""
    train, test = FeatureModels(spark, source_dir).held_out()
    out = mdl.knn_scores(test, train, KEY, LABEL, list(prep.NUMERIC_FEATURES), k=5)
    return out.select(KEY, "label", "score", "prediction")


def logistic_regression_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic regression (C = 1)."""
    train, _ = FeatureModels(spark, source_dir).held_out()
    weighted = prep.with_class_weights(train, LABEL, WEIGHT)
    model = mdl.fit_logistic_regression(weighted, list(prep.NUMERIC_FEATURES), LABEL, WEIGHT, c=1.0)
    rows = mdl.logistic_coefficients(model, list(prep.NUMERIC_FEATURES))
    return spark.createDataFrame(rows, "term string, coefficient double")


def random_forest_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class-weighted 100-tree forest scores for the held-out stays."""
    train, test = FeatureModels(spark, source_dir).held_out()
    weighted = prep.with_class_weights(train, LABEL, WEIGHT)
    model = mdl.fit_random_forest(weighted, list(prep.NUMERIC_FEATURES), LABEL, WEIGHT, trees=100, seed=SEED, key=KEY)
    return mdl.score_model(model, test, KEY, LABEL, "Random Forest").select(KEY, "label", "score", "prediction")


def forest_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity importance of each feature in the class-weighted forest (sums to 1)."""
    train, _ = FeatureModels(spark, source_dir).held_out()
    weighted = prep.with_class_weights(train, LABEL, WEIGHT)
    cols = list(prep.NUMERIC_FEATURES)
    model = mdl.fit_random_forest(weighted, cols, LABEL, WEIGHT, trees=100, seed=SEED, key=KEY)
    importances = model.stages[-1].featureImportances.toArray()
    return spark.createDataFrame([(c, float(v)) for c, v in zip(cols, importances)],
                                 "feature string, importance double")


def logit_significance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficient, standard error, z and p-value of age, weight, GCS and baseline creatinine."""
    cols = ["age", "weight_kg", "gcs_first", "creatinine_baseline"]
    data = feature_table(spark, source_dir).select(LABEL, *[F.col(c).cast("double") for c in cols]).dropna()
    data = checkpoint(data)  # every step of the fit reads it
    rows = mdl.logit_significance(data, cols, LABEL)
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z_value double, p_value double")


def l1_logistic_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """L1 logistic regression (C = 1) on the prepared training set; non-zero weights are selected."""
    sets = prepare(feature_table(spark, source_dir))
    model = mdl.fit_logistic_regression(sets.train, sets.feature_cols, LABEL, None, c=1.0, l1=True)
    rows = [(f, v, abs(v) > 1e-5) for f, v in mdl.logistic_coefficients(model, sets.feature_cols)[1:]]
    return spark.createDataFrame(rows, "feature string, coefficient double, selected boolean")


def _lasso(sets: PreparedSets, key: str = KEY, label: str = LABEL, folds: int = 5) -> dict:
    fold = F.pmod(F.xxhash64(F.lit(SEED), F.lit("fold"), F.col(key), F.col("draw")), F.lit(folds))
    return mdl.lasso_cv(sets.train.withColumn("fold", fold), sets.feature_cols, label, "fold")


def lasso_cv_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated LASSO on the oversampled training set; non-zero weights kept."""
    result = _lasso(prepare(feature_table(spark, source_dir)))
    rows = [(f, float(v), f in result["selected"], float(result["alpha"])) for f, v in result["coefficients"].items()]
    return spark.createDataFrame(rows, "feature string, coefficient double, selected boolean, alpha double")


# ---------------------------------------------------------------- the training job

@dataclass
class TrainedModels:
    scored: DataFrame
    selected: list[str]
    forest_path: str


def train_classifiers(features: DataFrame, out_dir: str, seed: int = SEED, key: str = KEY,
                      label: str = LABEL) -> TrainedModels:
    """Prepare, select features by LASSO, fit the three classifiers, save the forest, score the test set.

    The forest is saved with its preprocessing, so ``ScoringForest.load`` can score raw rows.
    """
    sets = prepare(features, seed=seed, key=key, label=label)
    selected = _lasso(sets, key, label)["selected"]
    if not selected:
        raise ValueError("LASSO selected no feature")
    train = prep.with_class_weights(sets.train, label, WEIGHT)
    forest_path = f"{out_dir}/models/random_forest"
    test, spark = sets.test, features.sparkSession

    def by_forest() -> DataFrame:
        forest = mdl.fit_random_forest(train, selected, label, WEIGHT, trees=100, seed=seed, key=key)
        ScoringForest(sets.steps, sets.encoded.select(key, *sets.feature_cols), forest, key).save(forest_path)
        return mdl.score_model(forest, test, key, label, "Random Forest")

    def by_regression() -> DataFrame:
        # Scores only need a converged model, not coefficients to ten digits.
        logit = mdl.fit_logistic_regression(train, selected, label, WEIGHT, c=1.0, tol=1e-6)
        return mdl.score_model(logit, test, key, label, "Logistic Regression")

    def by_neighbours() -> DataFrame:
        return mdl.knn_scores(test, sets.train, key, label, selected, 5, "KNN", train_key="row_id")

    scored = reduce(DataFrame.unionByName, at_once(spark, [by_forest, by_regression, by_neighbours]))
    scored.write.parquet(f"{out_dir}/scored")
    return TrainedModels(spark.read.parquet(f"{out_dir}/scored"), selected, forest_path)


def train_aki_classifiers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The training job; returns the held-out scores of all three models."""
    out = (out_dir or new_run_dir(spark, "training")).rstrip("/")
    return train_classifiers(feature_table(spark, source_dir), out).scored


def evaluate_classifiers(features: DataFrame, out_dir: str, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Train, score the holdout once, write confusion matrices and ROC points, summarise."""
    scored = train_classifiers(features, out_dir, key=key, label=label).scored
    metrics.confusion_matrix(scored).write.parquet(f"{out_dir}/confusion_matrices")
    metrics.roc_curve(scored).write.parquet(f"{out_dir}/roc_points")
    return metrics.summary_metrics(scored)


def evaluate_aki_classifiers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout AUC, accuracy, precision, recall and F1 of the three classifiers on the feature table."""
    out = (out_dir or new_run_dir(spark, "evaluation")).rstrip("/")
    return evaluate_classifiers(feature_table(spark, source_dir), out)


def feature_name(column: str) -> str:
    """Name that a CSV's column has as a feature: without dots, and apart from the jobs' own columns."""
    return re.sub("[.`]", "_", column) + "_" * (column.lower() in TAKEN)


def read_labelled_csv(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Rows of any headed CSV for training: types are inferred and ``CSV_ROW`` numbers the rows.

    Repeated rows stay. Columns without any value and anything that isn't a number or text are
    left out or read as text; dots in names become underscores. Rows need a target of 0 or 1.
    """
    rows = checkpoint(infer_csv(spark, path))
    if target not in rows.columns:
        raise ValueError(f"{path} has no column {target}")
    filled = rows.agg(*[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(rows.columns)]).first()
    numeric = numeric_columns(rows)
    used = [F.col(f"`{c}`").cast("double" if c in numeric else "string").alias(feature_name(c))
            for i, c in enumerate(rows.columns) if filled[f"n{i}"] and c != target]
    label = F.col(f"`{target}`").cast("int").alias(TARGET)
    wrong = rows.where(~F.coalesce(label.isin(0, 1), F.lit(False))).count()
    if wrong:
        raise ValueError(f"{wrong} rows of {path} have a {target} other than 0 and 1")
    rows = rows.select(*used, label)
    return rank_within(rows, [], rows.columns, CSV_ROW)


def evaluate_from_csv(spark: SparkSession, path: str, target: str, out_dir: str) -> DataFrame:
    """Train the three classifiers from a CSV and report their holdout metrics.

    The scored holdout rows and the forest are kept under ``out_dir``.
    """
    return evaluate_classifiers(read_labelled_csv(spark, path, target), out_dir, CSV_ROW, TARGET)


def train_evaluate_from_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and label the wide extract, then train and evaluate from the CSV that this exports."""
    out = (out_dir or new_run_dir(spark, "csv-training")).rstrip("/")
    clean_and_label_wide(spark, source_dir, f"{out}/cleaned")
    return evaluate_from_csv(spark, f"{out}/cleaned/labelled.csv", "AKI_diagnosis", out)
