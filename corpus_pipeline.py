"""From raw documents to token files: select by quality, drop near duplicates and benchmark text, mix, encode.

Each stage takes (spark, docs, sf_dir) and returns the documents that go on; the last returns
the index of the token files that it writes. Between stages the documents are written as
Parquet and read again, so a lost executor costs one stage at most. The operators see the columns
they need only, so further columns of the documents may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontaminate, mixing, quality, queries, simhash, token_files
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    judged = quality.resample(docs.select("doc_id", "text"), queries.good_labels(queries.read(spark, sf_dir, "labels")))
    return docs.join(judged.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = simhash.near_duplicates(docs.select("doc_id", "text"))
    copies = found.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages contaminate."""
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others")
    found = decontaminate.find_contamination(docs.select(others, "text"), queries.read(spark, sf_dir, "benchmark"))
    return found.where("NOT contaminated").select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or up to three times."""
    mix = mixing.mix_sources(docs.select("doc_id", "source", "text"), queries.repeating_weights)
    taken = mix.groupBy("doc_id").agg(F.max("times").alias("times the mix takes")).where("`times the mix takes` != 1")
    times = F.coalesce("times the mix takes", F.lit(1))
    repeated = docs.join(taken, "doc_id", "left").withColumn("times the mix takes", F.explode(F.array_repeat(F.lit(0), times)))
    return repeated.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's position in them."""
    path = new_run_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs.select("doc_id", "text"), path, queries.tokenizer_path())
    return token_files.read_index(spark, path).select("doc_id", "start", "n_tokens")


STAGES = [
    ("quality classifier", select_by_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table documents."""
    docs, root = queries.read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize_stage(stage(spark, docs, sf_dir), f"{root}/stage-{number}")
    return docs
