import os
import random

import pytest

from cohortlab.llm.edit_counts import CountTree, PieceCounter, apply_edit, build_trees, count_after_edits
from tests.llm.samples import ODD, documents


@pytest.fixture(scope="module")
def ranks_file(tokenizer_json):
    return os.path.join(os.path.dirname(tokenizer_json), "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def counter(ranks_file):
    with open(ranks_file, encoding="ascii") as file:
        return PieceCounter(file.read())


def test_random_edits_count_like_whole_texts(counter):
    random.seed(5)
    parts = ["the", " cat", " ", "  ", "\n", "'s", "'", "12", ".", "!?", "é", "日本", "\t ", "s", "x" * 40, " don't"]
    for _ in range(150):
        text = "".join(random.choices(parts, k=random.choice([0, 1, 5, 400, 2000])))
        tree = CountTree(*counter.leaves(text))
        for _ in range(12):
            start = random.randint(0, len(text) + 3)
            put = "".join(random.choices(parts, k=random.choice([0, 0, 1, 3, 200])))
            text, tree, _ = apply_edit(text, tree, counter, start, random.choice([0, 1, 2, 30, 900]), put)
            assert tree.tokens == len(counter._encoding.encode_ordinary(text))
            assert tree.sums[1, 0] == len(text)


def test_an_edit_encodes_its_surroundings_only(counter):
    text = ODD[7][1]
    _, _, again = apply_edit(text, CountTree(*counter.leaves(text)), counter, len(text) // 2, 3, "abc")
    assert again < 0.01 * len(text)


def test_edited_documents(spark, counter, ranks_file):
    docs = documents(spark)
    edits = [(1, 2, 0, 3, "A"), (1, 1, 4, 6, ""), (3, 1, 5, 5, "new text"), (8, 1, 100, 0, " more"), (99, 1, 0, 0, "no such"), (7, 1, None, None, None)]
    edits = spark.createDataFrame(edits, "doc_id long, number int, start int, removed int, put string")
    got = {r.doc_id: r for r in count_after_edits(docs, build_trees(docs, ranks_file), edits, ranks_file).collect()}
    texts = {r[0]: r[1] or "" for r in ODD}
    want = texts | {1: "A brown fox jumps over the lazy dog", 3: "new text", 8: texts[8][:100] + " more" + texts[8][100:]}
    assert {i: r.tokens_after for i, r in got.items()} == {i: len(counter._encoding.encode_ordinary(t)) for i, t in want.items()}
    assert {i: r.tokens_before for i, r in got.items()} == {i: len(counter._encoding.encode_ordinary(t)) for i, t in texts.items()}
    assert got[1].n_edits == 2 and got[2].n_edits == 0
    empty = documents(spark, [])
    assert count_after_edits(empty, build_trees(empty, ranks_file), edits, ranks_file).count() == 0
