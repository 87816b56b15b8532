"""Stage tables: write a step's result and continue from what was written.

Reading a stage back cuts the lineage, so a lost executor later in the job recomputes
from the stage files rather than from the raw tables, and each stage is inspectable
on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def materialize_stage(df: DataFrame, path: str, order_by: Iterable[str] = (),
                      fmt: str = "parquet") -> DataFrame:
    """Write ``df`` at ``path``, where nothing may be yet, sorted by ``order_by``, and read it back."""
    order = list(order_by)
    out = df.orderBy(*order) if order else df
    out.write.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)
