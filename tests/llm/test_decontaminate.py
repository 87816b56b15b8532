import re
from hashlib import sha256

from cohortlab.llm.decontaminate import find_contamination, remove_spans
from cohortlab.llm.queries import benchmark_contamination
from tests.llm.samples import documents
from tests.llm.test_simhash import lower_ascii

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_hits(text, items):
    words = re.findall(WORD, lower_ascii(text))
    hit, found = set(), set()
    for item, item_text in items:
        item_words = re.findall(WORD, lower_ascii(item_text))
        n = min(13, len(item_words))
        windows = {tuple(item_words[i:i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_a_table_matches_brute_force(spark, sf01):
    items = [tuple(r) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    hits = 0
    for r in benchmark_contamination(spark, sf01).collect():
        words, hit, found = brute_hits(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (words, hit, len(found)), r
        assert r.items_sha256 == sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= words)
        hits += r.contaminated
    assert hits


def test_short_items_odd_documents_and_several_passes(spark):
    items = [(1, "The lazy dog!"), (2, "Word5 word6"), (3, None), (4, " . "), (5, "one"), (6, "THE LAZY DOG"), (7, "café")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for limit in (1_000_000, 4):
        found = find_contamination(docs, benchmark, broadcast_words=limit)
        assert {c.lower() for c in found.columns} >= {"n_words", "doc_id", "source"}
        for r in found.select("doc_id", "n_words", "n_hit", "hit_items").collect():
            assert (r.n_words, r.n_hit, r.hit_items) == brute_hits(texts[r.doc_id], items), r.doc_id
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_removed_spans_leave_the_other_words(spark):
    benchmark = spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string")
    cut = remove_spans(find_contamination(documents(spark), benchmark))
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[1] == "The jumps over the lazy dog" and texts[3] is None and texts[7] == "one two"
