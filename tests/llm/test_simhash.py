import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlab.llm.queries import near_duplicate_components
from cohortlab.llm.simhash import close_links, near_duplicates
from tests.llm.samples import documents


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints):
    """Smallest id reachable over fingerprints at most two bits apart."""
    ids, label = sorted(prints), {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    label[a], changed = label[b], True
    return label


def test_odd_documents_match_brute_force(spark):
    docs = documents(spark)
    want = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect()}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == brute_components(want)


def test_a_table_matches_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    want = {r.doc_id: brute_fingerprint(r.text) for r in docs}
    got = {r.doc_id: r for r in near_duplicate_components(spark, sf001).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == brute_components(want)


@pytest.mark.parametrize("seed", range(3))
def test_links_connect_exactly_the_close_fingerprints(spark, seed):
    import random

    random.seed(seed)
    roots = [random.getrandbits(64) for _ in range(12)]
    prints = {r ^ sum(1 << b for b in random.sample(range(64), k)) for r in roots for k in (0, 1, 1, 2, 3, 4, 6)}
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    links = close_links(spark.createDataFrame(signed, "node long")).collect()
    mask = (1 << 64) - 1
    assert all((r.a ^ r.b & mask).bit_count() <= 64 and ((r.a & mask) ^ (r.b & mask)).bit_count() <= 2 for r in links)
    parent = {x: x for x in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        parent[root(r.a & mask)] = root(r.b & mask)
    for a in prints:
        for b in prints:
            assert (a ^ b).bit_count() > 2 or root(a) == root(b)


def test_a_crowded_chain_gets_one_component(spark):
    """Copies of one text and a long chain of fingerprints, each one bit from the next."""
    from cohortlab.llm.components import connected_components

    nodes = spark.range(200).select(F.col("id").alias("node"), (F.col("id") + 1000).alias("label"))
    links = spark.range(199).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.label for r in connected_components(nodes, links).collect()} == {1000}


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "alpha beta gamma delta", "a", 1), (3, "alpha beta gamma delta", "a", 1), (None, "something else here", "a", 1)]
    got = {(r.doc_id, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == {(None, 3), (3, 3), (None, None)}
    assert near_duplicates(documents(spark, [])).count() == 0
