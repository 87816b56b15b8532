"""Quality rules: counts against plain Python, trust against votes of known making, verdicts against labels."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cohortlab.llm.quality_rules import RULES, estimate, judge
from cohortlab.llm.queries import rule_verdicts
from tests.llm.samples import ODD, documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)


def counts(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_a_table_and_its_labels(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    found = rule_verdicts(spark, sf01)
    assert "Python" not in found._jdf.queryExecution().toString()
    got = {r.doc_id: r for r in found.collect()}
    assert {i: counts(r) for i, r in got.items()} == {i: brute(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got.values())
    labels = [r for r in spark.read.parquet(f"{sf01}/labels.parquet").where("quality IS NOT NULL").collect()
              if r.doc_id in got and not got[r.doc_id].base_failed]
    for quality in (0, 1):
        verdicts = [got[r.doc_id].kept for r in labels if r.quality == quality]
        assert verdicts and sum(v == bool(quality) for v in verdicts) >= 0.95 * len(verdicts)


def test_odd_texts(spark):
    random.seed(2)
    rows = ODD + [(100 + i, "".join(random.choices(["a ", "b ", "c\n", "\t", "é# ", "\n", "\U0001f600 "], k=random.randint(1, 400))), None, 0)
                  for i in range(60)] + [(9, "repeated id", "a", 1), (9, "repeated id", "a", 1)]
    got = judge(documents(spark, rows)).collect()
    assert sorted((r.doc_id, *counts(r)) for r in got) == sorted((r[0], *brute(r[1])) for r in rows)
    empty = next(r for r in got if r.doc_id == 3)
    assert set(empty.votes) == {-1} and not empty.kept


def test_trust_follows_from_votes_alone(spark):
    random.seed(7)
    made = [(0.02, 0.7), (0.1, 0.6), (0.05, 0.9), (0.3, 0.5), (0.01, 0.4)]

    def votes():
        bad = random.random() < 0.3
        return tuple(-1 if random.random() < 0.2 else int(random.random() < share[bad]) for share in made)

    rows = [(list(v), n) for v, n in Counter(votes() for _ in range(40_000)).items()]
    trust = estimate(spark.createDataFrame(rows, "votes array<int>, n long"), len(made))
    assert abs(trust.good - 0.7) < 0.03
    assert all(abs(a - b) < 0.05 for found, true in zip(trust.bad_votes, made) for a, b in zip(found, true))


def test_one_vote_is_not_enough(spark):
    """Long words alone, as in a chemist's text, don't make a document bad."""
    rows = [(i, " ".join(f"{chr(97 + i % 26)}w{i}x{k}" for k in range(60)), "a", 1) for i in range(200)]
    rows.append((999, " ".join(f"methylphenyl{k}hydroxide" for k in range(60)), "a", 1))
    got = judge(documents(spark, rows)).where(F.col("doc_id") == 999).first()
    assert got.votes[[r.name for r in RULES].index("long_words")] == 1 and got.kept


def test_an_empty_table(spark):
    assert judge(documents(spark, [])).count() == 0
