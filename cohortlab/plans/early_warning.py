"""Early warning of kidney injury: what was known about each stay hour by hour, and what alerts on it are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.cohort import ADMISSION_KEYS
from cohortlab.operators.events import CREATININE_ITEM, VITAL_ITEMS, creatinine_readings, valid_chart_values
from cohortlab.operators.ranking import exact_quantiles
from cohortlab.operators.shallow_forest import fit_shallow_forest
from cohortlab.plans.cohort import FeaturePipeline
from cohortlab.plans.events import onset_of_aki
from cohortlab.plans.wide_extract import LAB_ITEMS, LAB_PLACEHOLDER, score_by_other_folds
from cohortlab.session import checkpoint, new_run_dir
from cohortlab.sources.stage import materialize_stage

LAST_HOUR = 120
THRESHOLDS = range(10, 100, 10)
#: Levels of a tree. A stay's hours resemble each other, so deeper trees would learn single stays.
DEPTH = 8
#: Hours ahead of each row in which AKI is looked for.
AHEAD = 48
MEASURES = {**VITAL_ITEMS, "creatinine": (CREATININE_ITEM,), **{name: (item,) for name, item in LAB_ITEMS.items()}}


def _known_values(p: FeaturePipeline, stays: DataFrame) -> DataFrame:
    """Values of the stays with the first full hour at which each was known."""
    vitals = valid_chart_values(p.tables.chartevents, [i for items in VITAL_ITEMS.values() for i in items])
    vitals = vitals.select("icustay_id", "itemid", "charttime", "valuenum", F.greatest("charttime", "storetime").alias("known"))
    t = p.tables.labevents
    labs = t.where(F.col("itemid").isin(*LAB_ITEMS.values()) & (F.col("valuenum") > 0) & (F.col("valuenum") != LAB_PLACEHOLDER))
    labs = labs.unionByName(creatinine_readings(t)).select(*ADMISSION_KEYS, "itemid", "charttime", "valuenum", F.col("charttime").alias("known"))
    columns = ["icustay_id", "itemid", "charttime", "valuenum", "known", "intime"]
    values = vitals.join(stays.select("icustay_id", "intime"), "icustay_id").select(*columns).unionByName(
        labs.join(stays.select(*ADMISSION_KEYS, "icustay_id", "intime"), list(ADMISSION_KEYS)).select(*columns))
    hour = F.expr("greatest((timestampdiff(MICROSECOND, intime, known) + 3599999999) div 3600000000, 0)").cast("int")
    return values.withColumn("hour", hour).where(F.col("hour") <= LAST_HOUR)


def hourly_risk(p: FeaturePipeline) -> DataFrame:
    """One row per stay and hour until AKI begins, the stay ends or 120 hours have passed.

    Holds the latest value of each measure that was known at that hour, ``onset_time``, the row's
    own ``time`` and whether AKI begins within the next 48 hours. Values are reduced to one per
    stay, hour and measure before they are carried forward over the stay's hours.
    """
    stays = checkpoint(p.cohort.join(onset_of_aki(p).select("icustay_id", "onset_time"), "icustay_id"))
    latest = F.struct(F.col("charttime").alias("t"), (-F.col("valuenum")).alias("v"))
    values = _known_values(p, stays).groupBy("icustay_id", "hour").agg(
        *[F.max(F.when(F.col("itemid").isin(*items), latest)).alias(name) for name, items in MEASURES.items()])
    hours = stays.select("subject_id", "icustay_id", "intime", "outtime", "onset_time",
                         F.explode(F.sequence(F.lit(0), F.lit(LAST_HOUR))).alias("hour"))
    so_far = Window.partitionBy("icustay_id").orderBy("hour")
    carried = hours.join(values, ["icustay_id", "hour"], "left").select(
        "subject_id", "icustay_id", "hour", "outtime", "onset_time", F.expr("timestampadd(HOUR, hour, intime)").alias("time"),
        *[(-F.max(name).over(so_far)["v"]).alias(name) for name in MEASURES])
    soon = F.expr(f"onset_time <= timestampadd(HOUR, {AHEAD}, time)")
    rows = carried.where("(outtime IS NULL OR time <= outtime) AND (onset_time IS NULL OR time < onset_time)")
    return rows.withColumn("aki_next_48h", F.coalesce(soon, F.lit(False)).cast("int")).drop("outtime")


def hourly_risk_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about each stay at each hour, and whether AKI begins within the next 48 hours."""
    rows = hourly_risk(FeaturePipeline.from_dir(spark, source_dir))
    return rows.select("subject_id", "icustay_id", "hour", *MEASURES, "aki_next_48h")


def _hourly_scores(train: DataFrame, held_out: DataFrame) -> DataFrame:
    """Scores by a class-weighted forest; gaps take the mean of the rows it learns from."""
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in MEASURES]).first().asDict()
    key = ["icustay_id", "hour"]
    forest = fit_shallow_forest(train.fillna(means), ["hour", *MEASURES], "aki_next_48h", key, depth=DEPTH)
    return forest.score(held_out.fillna(means), key)


def judge_alerts(scored: DataFrame) -> DataFrame:
    """Alerts at each threshold: a stay is alerted once, at its first hour that reaches the threshold.

    An alert is true if AKI begins within the next 48 hours. Without any rows all counts are 0.
    """
    lead = F.expr("timestampdiff(MICROSECOND, time, onset_time) / 3.6e9")
    alert = F.struct("hour", F.col("label").alias("true"), lead.alias("lead"))
    stays = scored.groupBy("icustay_id").agg(
        F.max("label").alias("aki"), *[F.min(F.when(F.col("score") >= t / 100, alert)).alias(f"at_{t}") for t in THRESHOLDS])
    each = F.array(*[F.struct(F.lit(t).alias("threshold_pct"), F.col(f"at_{t}").alias("alert")) for t in THRESHOLDS])
    alerts = checkpoint(stays.select("aki", F.inline(each)))
    true = F.col("alert.true") == 1
    counts = alerts.groupBy("threshold_pct").agg(
        F.count("*").alias("n_stays"), F.sum("aki").alias("n_aki_stays"), F.count("alert").alias("n_alerted"), F.count_if(true).alias("n_true_alerts"))
    leads = exact_quantiles(alerts.where(true).select("threshold_pct", "alert.lead"), ["threshold_pct"], "lead", {"median_lead_hours": 0.5})
    grid = scored.sparkSession.createDataFrame([(t,) for t in THRESHOLDS], "threshold_pct int")
    return grid.join(counts, "threshold_pct", "left").fillna(0).join(leads, "threshold_pct", "left")


def early_warning_alerts(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many stays hourly alerts would reach at each threshold, how many rightly and how early.

    Every hour is scored by a forest that never saw the patient; the scored hours are kept under ``scored_hours``.
    """
    out = (out_dir or new_run_dir(spark, "early-warning")).rstrip("/")
    scored = score_by_other_folds(hourly_risk(FeaturePipeline.from_dir(spark, source_dir)), label="aki_next_48h",
                                  key=("icustay_id", "hour"), carry=("time", "onset_time"), fit_and_score=_hourly_scores)
    return judge_alerts(materialize_stage(scored, f"{out}/scored_hours"))
