"""Cohort selection: inclusion and exclusion by diagnosis code, first ICU stay per admission.

Every step is a join or an aggregate on the admission key ``(subject_id, hadm_id)``.
Written in this order, Spark hash-partitions the stays once on that key and the semi
join, the anti join and the first-stay aggregate all reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.clinical import hours_since

# ICD-9 codes (stored without dots) for diabetic ketoacidosis.
DKA_CODES = ("25010", "25011", "25012", "25013")
# ICD-9 codes for chronic kidney disease stage 5 and end-stage renal disease.
CKD5_CODES = ("5855", "5856")

ADMISSION_KEYS = ("subject_id", "hadm_id")
COHORT_COLUMNS = ("subject_id", "hadm_id", "icustay_id", "intime", "outtime")


def filter_codes(df: DataFrame, column: str, codes: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``codes`` exactly (NULL matches nothing)."""
    return df.filter(F.col(column).isin(list(codes)))


def coded_admissions(diagnoses: DataFrame, codes: Iterable[str],
                     keys: tuple[str, ...] = ADMISSION_KEYS) -> DataFrame:
    """Distinct admissions holding at least one of ``codes``."""
    return filter_codes(diagnoses, "icd9_code", codes).select(*keys).distinct()


def include_by_diagnosis(stays: DataFrame, diagnoses: DataFrame, codes: Iterable[str],
                         keys: tuple[str, ...] = ADMISSION_KEYS) -> DataFrame:
    """Stays of admissions coded with any of ``codes``; repeated codes do not fan out."""
    return stays.join(filter_codes(diagnoses, "icd9_code", codes).select(*keys), list(keys), "left_semi")


def exclude_by_diagnosis(stays: DataFrame, diagnoses: DataFrame, codes: Iterable[str],
                         keys: tuple[str, ...] = ADMISSION_KEYS) -> DataFrame:
    """Stays of admissions with none of ``codes``; other admissions of the patient stay."""
    return stays.join(filter_codes(diagnoses, "icd9_code", codes).select(*keys), list(keys), "left_anti")


def first_stay(stays: DataFrame, by: tuple[str, ...] = ADMISSION_KEYS,
               order: tuple[str, ...] = ("intime", "icustay_id"),
               carry: tuple[str, ...] = ("outtime",)) -> DataFrame:
    """First stay per ``by`` group: earliest ``intime``, ties to the smallest ``icustay_id``.

    Written as ``min`` over a struct rather than ``row_number``: the aggregate combines
    partially before the shuffle, so an admission with very many stays never lands whole
    in one task.
    """
    picked = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    out = stays.groupBy(*by).agg(picked)
    return out.select(*by, *[F.col(f"_first.{c}").alias(c) for c in order + carry])


def build_cohort(diagnoses: DataFrame, stays: DataFrame,
                 include: Iterable[str] = DKA_CODES,
                 exclude: Iterable[str] = CKD5_CODES,
                 keep_duplicates: bool = False) -> DataFrame:
    """First ICU stay of every admission coded with ``include`` and not with ``exclude``.

    One row per qualifying admission that has a stay, with columns
    ``subject_id, hadm_id, icustay_id, intime, outtime``.  ``keep_duplicates=True``
    gives one row per distinct matching inclusion code of the admission.
    """
    include = list(include)
    candidates = stays.select(*COHORT_COLUMNS)
    candidates = include_by_diagnosis(candidates, diagnoses, include)
    candidates = exclude_by_diagnosis(candidates, diagnoses, exclude)
    cohort = first_stay(candidates).select(*COHORT_COLUMNS)
    if keep_duplicates:
        codes = filter_codes(diagnoses, "icd9_code", include).select(*ADMISSION_KEYS, "icd9_code").distinct()
        cohort = cohort.join(codes, list(ADMISSION_KEYS), "inner").select(*COHORT_COLUMNS)
    return cohort


def filter_min_stay(cohort: DataFrame, hours: int = 24) -> DataFrame:
    """Stays lasting at least ``hours`` whole hours (truncated); NULL ``outtime`` is dropped."""
    return cohort.filter(hours_since("outtime", "intime") >= F.lit(hours))
