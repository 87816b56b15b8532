"""Alignment of two tokenizers against a plain loop over whole texts."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlab.llm import alignment
from cohortlab.llm.queries import tokenizer_alignment
from tests.llm.samples import ODD, documents

TEXTS = [
    "it's <|endoftext|> and <s>plain</s>  two  spaces \n b", "ends in a space ", "ends in two  ", " ", "  ", "\n", "a",
    "  x  y　 z\u0085 w é à ß 日本 語 € “q” …", "mark ▁ of the pieces", "nul\x00 byte \x1c q", "\U0001f600 \U0001f469‍\U0001f52c",
    "x" * 3000 + " " * 50 + "12345678901234567890", "the the the the the the cat", "tab\tand\r\nlines\n\n\n  end\n ", "<0x41> <unk>",
]


@pytest.fixture(scope="module")
def models(tokenizer_json):
    return [os.path.join(os.path.dirname(tokenizer_json), n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def want(texts, models):
    first, second = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    first.encode_special_tokens = True
    letters = alignment.Aligner._byte_letters()
    rows, holders = {}, defaultdict(set)
    for doc, text in texts.items():
        raw = f" {text}".encode()
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i in b for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(p) != raw for p in parts):
            rows[doc] = (0, 0, [], Counter())
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        shared, groups = sorted(set(ends[0]) & set(ends[1])), []
        for start, end in zip([0, *shared], shared):
            groups.append(tuple([i for i, e in zip(ids, es) if start < e <= end] for ids, es in zip((a, b), ends)))
        links = Counter((i, j) for left, right in groups for i in left for j in right)
        for pair in links:
            holders[pair].add(doc)
        rows[doc] = len(a), len(b), groups, links
    top = defaultdict(int)
    for (i, _), docs in holders.items():
        top[i] = max(top[i], len(docs))
    for doc, (n_a, n_b, groups, links) in rows.items():
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (doc, n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if len(holders[p]) == top[p[0]]),
               sum(n * len(holders[p]) for p, n in links.items()), sha256(written.encode()).hexdigest() if groups else "")


def scores(spark, docs, path, models):
    alignment.write_alignment(docs, path, *models)
    got = alignment.document_scores(spark, path, alignment.pair_counts(spark, path))
    return sorted(tuple(r) for r in got.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())


def test_odd_texts(spark, models, tmp_path):
    texts = {r[0]: (r[1] or "")[:3000] for r in ODD} | {100 + i: t for i, t in enumerate(TEXTS)}
    docs = documents(spark, [(i, t, "a", 1) for i, t in texts.items()] + [(500, None, "a", 1)])
    assert scores(spark, docs, str(tmp_path / "a"), models) == sorted(want(texts | {500: ""}, models))


def test_a_table(spark, sf001, models):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert sorted(map(tuple, tokenizer_alignment(spark, sf001).collect())) == sorted(want(texts, models))


def test_frequent_pairs_fill_whole_bitmaps(spark, models, tmp_path):
    texts = {i: "the cat " * (i % 3) + f"sat {i % 7}" for i in range(4000)}
    docs = documents(spark, [(i, t, "a", 1) for i, t in texts.items()]).coalesce(1)
    path = str(tmp_path / "a")
    assert scores(spark, docs, path, models) == sorted(want(texts, models))
    sizes = {len(r.bitmap) for r in spark.read.parquet(path).where("a IS NOT NULL").collect()}
    assert alignment.BLOCK_DOCS // 8 in sizes and min(sizes) < 1200
    pairs = alignment.pair_counts(spark, path).agg({"links": "sum"}).first()[0]
    assert pairs == sum(r[4] for r in want(texts, models))


def test_an_empty_table(spark, models, tmp_path):
    assert scores(spark, documents(spark, []), str(tmp_path / "a"), models) == []
