import re

import pytest

from cohortlab.llm.mixing import mix_sources, share_budget
from cohortlab.llm.queries import mixed_sources, repeating_weights
from cohortlab.llm.thresholds import find_thresholds
from tests.llm.samples import documents


def test_shares_follow_weights_up_to_the_cap():
    assert share_budget([100, 100, 100], [5, 2, 1], 300) == pytest.approx([187.5, 75, 37.5])
    assert share_budget([10, 100, 100], [5, 2, 1], 210) == pytest.approx([30, 120, 60])
    assert share_budget([0, 0], [1, 1], 0) == [0, 0]
    assert share_budget([], [], 0) == []


def test_thresholds_come_nearest_to_the_budget(spark):
    rows = [(g, (i * 7919 % 1000) << 40 | i, i % 9) for g in (0, 1) for i in range(600)]
    items = spark.createDataFrame(rows, "group int, value long, size int")
    budgets = {0: 700.0, 1: 1e9, 2: 5.0, 3: 0.0}
    cuts = find_thresholds(items, budgets)
    taken = sum(s for g, v, s in rows if g == 0 and v <= cuts[0])
    best = min(abs(700 - sum(s for g, v, s in rows if g == 0 and v <= cut)) for _, cut, _ in rows)
    assert abs(700 - taken) == best
    assert cuts[1] == (1 << 60) - 1 and cuts[3] == -1


def test_each_source_comes_near_its_target(spark, sf01):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    mix = mixed_sources(spark, sf01).collect()
    assert len(mix) == len(docs)
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[r.doc_id].text or "")) for r in own)
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2
        assert all(r.taken in [k * r["size"] for k in range(4)] for r in own)
    again = mixed_sources(spark, sf01).collect()
    assert sorted(mix) == sorted(again)


def test_odd_documents(spark):
    mix = {r.doc_id: r for r in mix_sources(documents(spark), repeating_weights).collect()}
    assert len(mix) == 10 and mix[3]["size"] == 0 and mix[4].taken == 0
    assert mix[9].source is None and mix[9].source_size == 6
    assert mix_sources(documents(spark, []), repeating_weights).count() == 0
