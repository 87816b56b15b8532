"""Small documents that tests build, odd rows among them. All content is made up."""

from pyspark.sql import DataFrame, SparkSession

LONG = " ".join(f"word{i % 997}" for i in range(30_000))

ODD = [
    (1, "The quick brown fox jumps over the lazy dog", "a", 9),
    (2, "the QUICK brown fox\tjumps over\nthe lazy dog", "a", 9),
    (3, None, "a", None),
    (4, "", None, 0),
    (5, " \n\t ", "b", 3),
    (6, "one", "b", 3),
    (7, "one two", "c", 7),
    (8, LONG, "c", len(LONG)),
    (9, "nul\x00byte café ÉCOLE \U0001f600 日本語 non breaking", None, 40),
    (10, LONG + " changed", "c", len(LONG) + 8),
]


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """Documents with an extra column whose name clashes with results."""
    return spark.createDataFrame(
        [(*r, "kept") for r in (ODD if rows is None else rows)],
        "doc_id long, text string, source string, n_chars int, N_Words string")
