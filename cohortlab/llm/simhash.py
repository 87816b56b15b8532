"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits, each set if over half of the text's shingle hashes have it.
Fingerprints that differ in at most two bits agree on at least three of five blocks of bits,
so close pairs meet on one of the ten choices of three blocks. Equal fingerprints are merged
first. Inside a shared block, fingerprints meet on the values that one flipped bit leads to:
two are at most two bits apart exactly if they share such a value. At most 27 fingerprints
meet on one value, so a crowded block never expands to all its pairs, and none is skipped.

Null and empty texts have fingerprint zero and link like any other. Repeated rows share a
component. A fingerprint that only rows without id have links to none and has a null component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.components import connected_components
from cohortlab.llm.text import WHITESPACE, annotate, split_words
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

SHINGLE_WORDS = 3
HASH_SEED = 42
#: First bit of each of the five blocks, and the end.
BLOCKS = (0, 13, 26, 39, 52, 64)


def fingerprints(texts: list[str | None], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its shingles of lower-cased words (fewer words: all of them)."""
    words = split_words(texts, WHITESPACE)
    counts = np.diff(words.first)
    n = np.where(counts >= shingle, counts - shingle + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(texts)), n)
    first = words.first[doc] + np.arange(begins[-1]) - begins[doc]
    last = np.minimum(first + shingle, words.first[doc + 1]) - 1
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], HASH_SEED) for a, b in
                          zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)),
                         dtype=np.uint64, count=len(first))
    out = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, begins[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > n[some, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def close_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of ``prints(node)``, distinct longs, at most two bits apart."""
    choices = []
    for kept in combinations(range(5), 3):
        free = [bit for k in range(5) if k not in kept for bit in range(BLOCKS[k], BLOCKS[k + 1])]
        mask = ~sum(1 << bit for bit in free) & ((1 << 64) - 1)
        signed = [x - (1 << 64) if x >> 63 else x for x in (mask, 0, *(1 << bit for bit in free))]
        choices.append((signed[0], signed[1:]))
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("node").bitwiseAND(F.lit(m)).alias("block"))
                     for i, (m, _) in enumerate(choices)])
    blocks = prints.select("node", F.inline(keys))
    shared = blocks.groupBy("choice", "block").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    flips = F.element_at(F.array(*[F.array(*[F.lit(x) for x in f]) for _, f in choices]), F.col("choice") + 1)
    near = (blocks.join(shared, ["choice", "block"])
            .select("choice", "node", F.explode(F.transform(flips, lambda x: F.col("node").bitwiseXOR(x))).alias("value")))
    met = near.groupBy("choice", "value").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    pairs = met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a != b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Id, fingerprint (long) and component_id, the smallest id reachable over close fingerprints."""
    spark = docs.sparkSession
    root = new_run_dir(spark, "simhash")
    added = T.StructType().add("fingerprint", "long")
    prints = annotate(docs, text_col, added, lambda: lambda texts: [fingerprints(texts, shingle).view(np.int64)], [id_col])
    prints = materialize_stage(prints, f"{root}/fingerprints")
    nodes = prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min(id_col).alias("least"))
    nodes = materialize_stage(nodes, f"{root}/nodes")
    named = nodes.where("least IS NOT NULL")
    labels = connected_components(named.select("node", F.col("least").alias("label")), close_links(named.select("node")))
    return (prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select(id_col, "fingerprint", F.col("label").alias("component_id")))
