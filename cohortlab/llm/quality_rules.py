"""Quality of documents from rules that vote or abstain, weighted by how far they can be trusted.

Each rule looks at one trait of a text and votes good, votes bad or abstains in between. No single
rule decides. Expectation-maximisation finds, without any labels, how often each rule votes bad on
good and on bad documents, and from that the probability that a document is good given all votes.
Two traits of the same fault confirm each other; a vote that nothing confirms counts little.

Texts are read once; what follows works on counts, and the estimation on distinct sets of votes,
of which there are three to the power of the number of rules at most.

Null and empty texts have no words: all rules abstain and the base check fails. Repeated rows each
get a row. An empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: A word of letters, digits and inner hyphens or apostrophes, with a quote or bracket before and two marks behind at most.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])[\"'(«¿¡]?[\p{L}\p{N}]++(?:['’-][\p{L}\p{N}]++)*+[.,;:!?)\"'»]?(?![^\x20\x09-\x0D])"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: Estimation ends when no probability moves by more than this, or after so many steps.
TOLERANCE, STEPS = 1e-3, 60


class Rule(NamedTuple):
    """Votes good while ``trait`` is at most ``good``, and bad from ``bad`` on."""

    name: str
    trait: str
    good: float
    bad: float


#: Traits are shares of a document's words, but for the length of its words.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.05, 0.2),
    Rule("odd_words", "1 - n_plain / n_words", 0.15, 0.35),
    Rule("capitals", "n_capitals / word_chars", 0.15, 0.35),
    Rule("exclamations", "n_exclamations / n_words", 0.1, 0.3),
    Rule("repeats", "n_repeat_words / n_words", 0.15, 0.4),
    Rule("few_words", "1 - n_distinct / n_words", 0.5, 0.75),
    Rule("repeated_lines", "n_dup_lines / n_lines", 0.15, 0.4),
    Rule("long_words", "word_chars / n_words", 9.0, 14.0),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words within runs of three words that occur twice or more in the text.

    The hash of each run and its position share one number, so sorting numbers brings equal runs
    together. Runs are then compared word by word, because their hashes are cut short.
    """
    bits = F.length(F.bin(F.size(words)))

    def run(i: Column) -> Column:
        key = F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        return F.call_function("shiftleft", key, bits).bitwiseOR(i.cast("long"))

    def place(packed: Column) -> Column:
        return packed.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1).cast("int")

    def same(a: Column, b: Column) -> Column:
        alike = F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0
        return F.coalesce(alike & (F.slice(words, place(a) + 1, 3) == F.slice(words, place(b) + 1, 3)), F.lit(False))

    runs = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), run))
    repeated = _let(runs, lambda s: F.filter(s, lambda r, k: same(r, F.get(s, k - 1)) | same(r, F.get(s, k + 1))))
    # Each run covers three words, or those before the next repeated run begins.
    covered = _let(F.sort_array(F.transform(repeated, place)), lambda at: F.aggregate(
        F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b))
    return F.when(F.size(words) >= 4, covered).otherwise(0)


def measure(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each document that the rules look at, computed in one pass over the texts."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        F.size(F.array_distinct(words)).alias("n_distinct"), _repeated_words(words).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.select(F.col(f"`{id_col}`").alias("id"), _let(words, of_words).alias("words"), _let(lines, of_lines).alias("lines"),
                        *[F.regexp_count(text, F.lit(pattern)).alias(name) for name, pattern in (
                            ("n_symbols", SYMBOLS), ("n_plain", PLAIN_WORD), ("n_capitals", r"\p{Lu}"), ("n_exclamations", "[!?]"))])
    return found.select("id", "words.*", "lines.*", "n_symbols", "n_plain", "n_capitals", "n_exclamations")


def votes(rules: tuple[Rule, ...]) -> Column:
    """One vote for each rule: 1 for bad, 0 for good, -1 for none."""
    def vote(rule: Rule) -> Column:
        trait = F.when(F.col("n_words") > 0, F.expr(rule.trait))
        return F.when(trait >= rule.bad, 1).when(trait <= rule.good, 0).otherwise(-1)

    return F.array(*[vote(r) for r in rules])


class Trust(NamedTuple):
    """Share of good documents, and how often each rule that votes says bad on good and on bad ones."""

    good: float
    bad_votes: tuple[tuple[float, float], ...]

    def probability(self, votes: Column) -> Column:
        """That a document with these votes is good."""
        def weight(rule: int, wrong: float, right: float) -> Column:
            vote = votes[rule]
            return (F.when(vote == 1, math.log(wrong / right)).when(vote == 0, math.log((1 - wrong) / (1 - right)))
                    .otherwise(0.0))

        odds = [weight(i, *shares) for i, shares in enumerate(self.bad_votes)]
        return 1 / (1 + F.exp(-reduce(Column.__add__, odds, F.lit(math.log(self.good / (1 - self.good))))))


def estimate(patterns: DataFrame, rules: int) -> Trust:
    """Expectation-maximisation over distinct ``votes`` with their number of documents ``n``.

    It starts from rules that hardly ever fault a good document. With a laxer start, a common fault
    can pass for a trait of good documents. Shares are smoothed by one document on each side, so
    none becomes certain.
    """
    trust = Trust(0.8, ((0.02, 0.3),) * rules)
    for _ in range(STEPS):
        good = F.col("n") * trust.probability(F.col("votes"))
        bad = F.col("n") - good
        sums = [F.sum(good), F.sum(bad)]
        for i in range(rules):
            vote = F.col("votes")[i]
            sums += [F.sum(F.when(vote == v, side)) for side in (good, bad) for v in (0, 1)]
        good_docs, bad_docs, *of_rules = [x or 0.0 for x in patterns.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        shares = [(of_rules[i + 1] + 1) / (of_rules[i] + of_rules[i + 1] + 2) for i in range(0, len(of_rules), 2)]
        last, trust = trust, Trust((good_docs + 1) / (good_docs + bad_docs + 2), tuple(zip(shares[0::2], shares[1::2], strict=True)))
        moved = [abs(a - b) for old, new in zip(last.bad_votes, trust.bad_votes, strict=True) for a, b in zip(old, new, strict=True)]
        if max(*moved, abs(last.good - trust.good)) < TOLERANCE:
            break
    return trust


def judge(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts, votes and probability of being good for each document, and whether it is kept.

    Documents that fail the base check, too few words or mostly repeated ones, are never kept.
    """
    measured = checkpoint(measure(docs, id_col=id_col, text_col=text_col).withColumn("votes", votes(rules)))
    trust = estimate(checkpoint(measured.groupBy("votes").agg(F.count("*").alias("n"))), len(rules))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "quality": trust.probability(F.col("votes"))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).withColumnRenamed("id", id_col)
