"""cohortlab: cohort selection, clinical feature engineering and risk modelling on Spark.

The library turns raw ICU research tables (patients, admissions, ICU stays, coded
diagnoses, lab results and charted values) into a model-ready feature table, profiles
data quality, prepares training sets and trains and evaluates classifiers.  Every step
is a DataFrame plan that Spark optimises and runs across the cluster.

Layout
------
``sources``    declared schemas, table readers, CSV import/export, ingest jobs
``functions``  column expressions (hour offsets, calendar age, labels, hashed draws)
``operators``  reusable DataFrame -> DataFrame steps (cohort, events, profile, ...)
``plans``      runnable jobs that read the source tables and compose the operators
``streaming``  Structured Streaming jobs that keep labels and clean tables current
"""

__version__ = "0.1.0"
