"""Feature blocks of the model-ready table: creatinine labels, demographics, first vitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.clinical import (
    absolute_rise,
    calendar_age,
    safe_ratio,
    windowed_label,
)
from cohortlab.operators.cohort import ADMISSION_KEYS
from cohortlab.operators.events import (
    GCS_TOTAL_ITEM,
    WEIGHT_ITEMS,
    align_events,
    creatinine_readings,
    first_values,
    item_condition,
    valid_chart_values,
    weight_condition,
    window_extremes,
)

LAB_FEATURE_COLUMNS = (
    "subject_id", "hadm_id", "creatinine_baseline", "creatinine_max_7d",
    "creatinine_rise", "creatinine_ratio", "aki_flag",
)
DEMOGRAPHIC_COLUMNS = (
    "subject_id", "hadm_id", "icustay_id", "gender", "age", "ethnicity", "admission_type",
    "insurance", "in_hospital_death", "weight_kg", "gcs_first",
)
FEATURE_COLUMNS = (
    "subject_id", "hadm_id", "icustay_id", "gender", "age", "ethnicity", "admission_type",
    "insurance", "weight_kg", "gcs_first", "creatinine_baseline", "creatinine_max_7d",
    "creatinine_rise", "creatinine_ratio", "in_hospital_death", "aki_flag",
)
ADULT_AGE = (18, 90)


def label_creatinine(extremes: DataFrame, round_to: int | None = None) -> DataFrame:
    """Rise, ratio (both rounded to 4 dp) and the AKI flag (unrounded unless ``round_to``)."""
    peak, base = F.col("creatinine_max_7d"), F.col("creatinine_baseline")
    return extremes.select(
        "subject_id", "hadm_id", "creatinine_baseline", "creatinine_max_7d",
        absolute_rise(peak, base).alias("creatinine_rise"),
        safe_ratio(peak, base).alias("creatinine_ratio"),
        windowed_label(peak, base, round_to=round_to).alias("aki_flag"),
    )


def lab_features(labevents: DataFrame, cohort: DataFrame, round_to: int | None = None,
                 boundaries: bool = False) -> DataFrame:
    """Creatinine baseline, 7-day peak, rise, ratio and AKI flag per cohort admission.

    Readings of every cohort stay of an admission are pooled, as the windows are per
    admission.  Repeated deliveries do not change a minimum or maximum, so no
    de-duplication shuffle is needed.
    """
    readings = creatinine_readings(labevents).select(
        "subject_id", "hadm_id", "charttime", "valuenum"
    )
    aligned = align_events(readings, cohort, ADMISSION_KEYS, boundaries=boundaries)
    return label_creatinine(window_extremes(aligned, ADMISSION_KEYS), round_to).select(*LAB_FEATURE_COLUMNS)


def first_weight_and_gcs(chartevents: DataFrame, stays: DataFrame | None = None) -> DataFrame:
    """First plausible weight and first GCS total per ICU stay, from one chart scan.

    When ``stays`` is given the events are first reduced to those stays with a semi
    join, so the aggregate only sees cohort rows.
    """
    items = list(WEIGHT_ITEMS) + [GCS_TOTAL_ITEM]
    events = valid_chart_values(chartevents, items).select("icustay_id", "itemid", "charttime", "valuenum")
    if stays is not None:
        events = events.join(stays.select("icustay_id"), "icustay_id", "left_semi")
    return first_values(
        events, "icustay_id",
        {"weight_kg": weight_condition(), "gcs_first": item_condition(GCS_TOTAL_ITEM)},
    )


def demographics(patients: DataFrame, admissions: DataFrame, cohort: DataFrame,
                 age_range: tuple[int, int] = ADULT_AGE) -> DataFrame:
    """Gender, calendar age, ethnicity, admission type, insurance and death flag per stay."""
    adm = admissions.select(
        "subject_id", "hadm_id", "admittime", "ethnicity", "admission_type", "insurance",
        F.col("hospital_expire_flag").alias("in_hospital_death"),
    )
    pat = patients.select("subject_id", "gender", "dob")
    stays = cohort.select("subject_id", "hadm_id", "icustay_id")
    out = stays.join(adm, list(ADMISSION_KEYS), "inner").join(pat, "subject_id", "inner")
    out = out.withColumn("age", calendar_age("admittime", "dob"))
    lo, hi = age_range
    return out.filter(F.col("age").between(lo, hi))


def demographics_vitals(patients: DataFrame, admissions: DataFrame, chartevents: DataFrame,
                        cohort: DataFrame, keep_duplicates: bool = False) -> DataFrame:
    """Adult demographics per cohort stay with first weight and first GCS (NULL if none).

    ``keep_duplicates=True`` joins the cohort a second time on the admission: c cohort rows of one admission give c * c rows.
    """
    demo = demographics(patients, admissions, cohort)
    if keep_duplicates:
        again = cohort.select(*ADMISSION_KEYS, F.col("icustay_id").alias("_stay"))
        demo = demo.drop("icustay_id").join(again, list(ADMISSION_KEYS), "inner").withColumnRenamed("_stay", "icustay_id")
    vitals = first_weight_and_gcs(chartevents, cohort)
    return demo.join(vitals, "icustay_id", "left").select(*DEMOGRAPHIC_COLUMNS)


def final_features(demo: DataFrame, labs: DataFrame, age_range: tuple[int, int] = ADULT_AGE) -> DataFrame:
    """Inner join of the stay-level and admission-level blocks, adults with a baseline."""
    lo, hi = age_range
    joined = demo.join(labs, list(ADMISSION_KEYS), "inner")
    joined = joined.filter(F.col("creatinine_baseline").isNotNull() & F.col("age").between(lo, hi))
    return joined.select(*FEATURE_COLUMNS)
