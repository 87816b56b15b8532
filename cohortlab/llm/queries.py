"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    alignment,
    decontaminate,
    language_model,
    mixing,
    nearest,
    quality,
    quality_rules,
    secret_ledger,
    simhash,
    surrogates,
    token_files,
)
from cohortlab.session import new_run_dir
from cohortlab.sources.tables import table_path

#: Weights of the sources in order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
WORD_TOKENIZER = "word_bpe_49k.json"
#: Tokenizers whose tokens are compared.
ALIGNED = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeating_weights(sources: list[str | None]) -> list[float]:
    return [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))]


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document a mix to target weights takes."""
    mix = mixing.mix_sources(read(spark, sf_dir, "documents"), repeating_weights)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates.

    The key comes from the setting cohortlab.surrogate.key; the default is for trials only.
    """
    key = spark.conf.get("cohortlab.surrogate.key", "set a secret key in production")
    return surrogates.replace_personal_data(read(spark, sf_dir, "documents"), key)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, and return position, length and checksum from the files."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, sf_dir, "documents"), path, tokenizer_path())
    index = token_files.read_index(spark, path)
    return token_files.with_checksums(index).select(
        "doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def _joined_digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        _joined_digest(F.col("hit_items")).alias("items_sha256"), "contaminated")


def good_labels(labels: DataFrame) -> DataFrame:
    """Ids with ``toxic`` and ``good``: whether the quality is high, null for toxic documents."""
    toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    return labels.select("doc_id", F.when(~toxic, F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Importance weight of each document, and whether it is kept."""
    return quality.resample(read(spark, sf_dir, "documents"), good_labels(read(spark, sf_dir, "labels")))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in each document by a ledger that starts empty."""
    ledger = new_run_dir(spark, "secret-ledger")
    found = secret_ledger.scan_secrets(read(spark, sf_dir, "documents"), ledger)
    base = F.filter("findings", lambda s: s["rule"].isin([r.name for r in secret_ledger.BASE_RULES]))

    def spans(findings: Column | str) -> Column:
        return F.transform(findings, lambda s: F.concat_ws(":", s["rule"], s["start"].cast("string"), s["end"].cast("string")))

    def number(rule: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        _joined_digest(spans(base)).alias("base_sha256"), F.array_join(spans("findings"), ",").alias("spans"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of each document, learnt from about six in seven of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(read(spark, sf_dir, "documents"), held_out, tokenizer_path())


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How usual the links between the tokens of two tokenizers are in each document."""
    path = new_run_dir(spark, "alignment")
    alignment.write_alignment(read(spark, sf_dir, "documents"), path, *map(tokenizer_path, ALIGNED))
    scores = alignment.document_scores(spark, path, alignment.pair_counts(spark, path))
    return scores.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of each document's words, lines and symbols, and the verdict of the quality rules."""
    found = quality_rules.judge(read(spark, sf_dir, "documents"))
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select("doc_id", *counts, "base_failed", "kept", "quality")
