"""Declared schemas of the source tables and a reader that enforces them.

Parquet carries its own schema, but a job must not silently run on a table that lost a
column or changed a type: a missing column would otherwise come back as all NULL and
quietly empty a cohort.  ``read_table`` checks the file schema against the declaration
(footer metadata only, no data scan) and then selects just the declared columns, so
Spark prunes everything else at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(
        ("subject_id", _B), ("gender", _S), ("dob", _TS), ("dod", _TS), ("expire_flag", _I)
    ),
    "admissions": _schema(
        ("hadm_id", _B), ("subject_id", _B), ("admittime", _TS), ("dischtime", _TS),
        ("deathtime", _TS), ("admission_type", _S), ("insurance", _S), ("language", _S),
        ("marital_status", _S), ("ethnicity", _S), ("edregtime", _TS), ("diagnosis", _S),
        ("hospital_expire_flag", _I),
    ),
    "icustays": _schema(
        ("icustay_id", _B), ("subject_id", _B), ("hadm_id", _B), ("dbsource", _S),
        ("first_careunit", _S), ("last_careunit", _S), ("intime", _TS), ("outtime", _TS),
        ("los", _D),
    ),
    "diagnoses_icd": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("seq_num", _I), ("icd9_code", _S)
    ),
    "labevents": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("itemid", _I), ("charttime", _TS),
        ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S),
    ),
    "chartevents": _schema(
        ("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("icustay_id", _B), ("itemid", _I),
        ("charttime", _TS), ("storetime", _TS), ("cgid", _B), ("value", _S), ("valuenum", _D),
        ("valueuom", _S), ("warning", _I), ("error", _I), ("resultstatus", _S), ("stopped", _S),
    ),
    "d_items": _schema(
        ("itemid", _I), ("label", _S), ("fluid", _S), ("dbsource", _S), ("linksto", _S),
        ("category", _S), ("unitname", _S),
    ),
    "population_wide": _schema(
        ("subject_id", _B), ("hadm_id", _B), ("icustay_id", _B), ("age", _D), ("gender", _S),
        ("ethnicity", _S), ("admission_type", _S), ("insurance", _S), ("weight", _D),
        ("height", _D), ("infusion_volume", _D), ("total_urine_output", _D),
        ("creatinine_48hrs", _D), ("creatinine_7days", _D), ("complications", _S),
        ("comorbidities", _S), ("dm_type", _S), ("gcs_eyes", _D), ("gcs_verbal", _D),
        ("gcs_motor", _D), ("heart_rate", _D), ("temperature", _D), ("wbc", _D), ("glucose", _D),
        ("bicarbonate", _D), ("anion_gap", _D), ("potassium", _D), ("sodium", _D), ("bun", _D),
        ("ph", _D), ("lactate", _D), ("sbp", _D), ("dbp", _D), ("resp_rate", _D), ("spo2", _D),
        ("hemoglobin", _D), ("los_icu_hours", _D),
    ),
    "model_scores": _schema(
        ("model", _S), ("icustay_id", _B), ("label", _I), ("score", _D), ("prediction", _I)
    ),
}

class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{table}: missing declared columns {missing}")
    wrong = [
        f"{f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if have[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{table}: " + "; ".join(wrong))


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, failing on missing columns."""
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(source_dir, name))
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


def read_extract(spark: SparkSession, source_dir: str, name: str, required: Iterable[str]) -> DataFrame:
    """Read those declared columns that a table has, failing if a required one is missing."""
    df = spark.read.parquet(table_path(source_dir, name))
    wanted = set(required)
    declared = T.StructType([f for f in SCHEMAS[name].fields if f.name in wanted or f.name in df.columns])
    check_schema(df.schema, declared, name)
    return df.select(*declared.fieldNames())


class SourceTables:
    """Lazy accessor for the source tables of one folder: ``SourceTables(spark, d).labevents``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class FrameTables(SourceTables):
    """Source tables given as DataFrames (an increment, a test fixture, a filtered view)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        for name, df in frames.items():
            check_schema(df.schema, SCHEMAS[name], name)
            self._cache[name] = df.select(*SCHEMAS[name].fieldNames())

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._cache:
            raise AttributeError(name)
        return self._cache[name]
