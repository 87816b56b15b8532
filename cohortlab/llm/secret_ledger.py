"""Secret scans over every version of every file, each content scanned once per rule version.

A text is addressed by its SHA-256. The ledger, a Parquet table, holds what each version of
each rule found in each content, findings or none. A scan looks only at contents and rule
versions that the ledger lacks, appends what it finds and joins the ledger back to all paths
that have the content. A changed pattern is a new version of its rule.

Null texts count as empty. Copies share one scan; a path with several texts gets a row for each.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage


class Rule(NamedTuple):
    """Matches of ``pattern`` are secrets if their ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


#: Rules for assigned values, access keys and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: All rules: also private key blocks, JSON web tokens and tokens that show their provider.
RULES = (
    *BASE_RULES,
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]++-----END [A-Z ]*PRIVATE KEY-----", 0, 64),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+", 0, 28),
    Rule("provider", r"(?<![A-Za-z0-9])(?:gh[opsur]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{20,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9])", 0, 24),
)
_SPANS = "array<struct<start:int,end:int>>"
COPIES_DEALT = 32
_LEDGER = f"address string, rule string, version string, spans {_SPANS}"


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end, in characters, of the rule's matches from left to right without overlap."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matches = F.regexp_extract_all(text, pattern, 0)

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        secret = F.regexp_extract(pair["match"], rule.pattern, rule.group)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(F.length(secret) >= rule.least, F.concat(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    none = F.array().cast(_SPANS)
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if it hasn't been written yet."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_unseen(docs: DataFrame, paths: DataFrame, ledger: str, *, path_col: str, text_col: str,
                rules: tuple[Rule, ...] = RULES) -> None:
    """Append to the ledger what the rules find in contents of ``paths`` that they haven't seen."""
    versions = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules])
    seen = read_ledger(docs.sparkSession, ledger).select("address", "rule", "version")
    unseen = (paths.groupBy("address").agg(F.min("path").alias("path"))
              .select("address", "path", F.inline(versions)).join(seen, ["address", "rule", "version"], "left_anti")
              .groupBy(F.col("address").alias("of"), F.col("path").alias("at")).agg(F.collect_set("rule").alias("todo")))
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(path_col).alias("path"), text.alias("text"), F.sha2(text, 256).alias("address"))
    todo = texts.join(unseen, (F.col("address") == F.col("of")) & F.col("path").eqNullSafe(F.col("at")))
    found = F.array(*[F.when(F.array_contains("todo", r.name), F.struct(
        F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules])
    rows = todo.select("address", F.explode(found).alias("found")).where("found IS NOT NULL").select("address", "found.*")
    rows.dropDuplicates(["address", "rule"]).write.mode("append").parquet(ledger)


def scan_secrets(docs: DataFrame, ledger: str, *, path_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date and return path, address and findings for each row of ``docs``.

    ``findings`` holds start, rule_number, rule and end, sorted by start and then by rule.
    """
    spark = docs.sparkSession
    address = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    paths = materialize_stage(docs.select(F.col(path_col).alias("path"), address.alias("address")),
                              new_run_dir(spark, "addresses"))
    scan_unseen(docs, paths, ledger, path_col=path_col, text_col=text_col, rules=rules)
    number = F.coalesce(*[F.when((F.col("rule") == r.name) & (F.col("version") == r.version), F.lit(i))
                          for i, r in enumerate(rules)])
    spans = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.col("number").alias("rule_number"), F.col("rule").alias("rule"), s["end"].alias("end")))
    found = (read_ledger(spark, ledger).withColumn("number", number).where("number IS NOT NULL AND size(spans) > 0")
             .groupBy("address").agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("findings")))
    none = F.array().cast("array<struct<start:int,rule_number:int,rule:string,end:int>>")
    # The copies of a text are dealt over several keys.
    deals = F.sequence(F.lit(0), F.lit(COPIES_DEALT - 1))
    dealt = paths.withColumn("deal", F.pmod(F.xxhash64("path"), F.lit(COPIES_DEALT)).cast("int"))
    return (dealt.join(found.withColumn("deal", F.explode(deals)), ["address", "deal"], "left")
            .select(F.col("path").alias(path_col), "address", F.coalesce("findings", none).alias("findings")))
