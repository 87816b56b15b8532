"""Tables kept current by appended changes.

Streams and refreshes append the new state of each key they touch, with the number of their batch.
The current table is the newest row of every key, found with one aggregate. A batch that runs again
after a stop appends the same rows under the same number and so changes nothing; run again
with corrected rows, the later ones count. Where a table format with ``MERGE INTO`` is available, it does the
same in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ORDER = ("batch", "_written")


def append_changes(rows: DataFrame, path: str, batch: int) -> None:
    """Add ``rows`` to the partition of their batch. Different batches may be written at the same time."""
    rows.withColumn("_written", F.current_timestamp()).write.mode("append").parquet(f"{path}/batch={batch}")


def newest_rows(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """The newest row of each ``key``; none if nothing was appended yet."""
    try:
        rows = spark.read.schema(f"{schema}, _written timestamp, batch bigint").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.drop(*_ORDER).columns), F.struct(*_ORDER)).alias("row"))
    return newest.select("row.*")
