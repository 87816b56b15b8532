"""Token counts that follow edits without encoding whole documents again.

Each document has a segment tree over its text: leaves hold the characters and tokens of a few
dozen pre-tokens, inner nodes the sums of what is below. An edit finds its leaves by descending
along the character sums. Only these are encoded again, from one pre-token before the edit until
the new text splits at an old leaf's border again; then the sums above them are updated. The
counts equal those of encoding the edited text as a whole, since a pre-token depends on no text
before it and on one character behind it.

Edits of a document apply in the order of their numbers, each to the text that the ones before
left. Positions beyond the end count as the end. Null texts are empty; documents without edits
keep their counts. Rows with equal id and text get the same edits.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the tokenizer splits a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 48
_REMEMBERED = 300_000


class PieceCounter:
    """Counts tokens of pre-tokens, each distinct one encoded once."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.split = regex.compile(PATTERN)
        self._known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self._known.get(piece)
        if n is None:
            if len(self._known) > _REMEMBERED:
                self._known.clear()
            n = self._known[piece] = len(self._encoding.encode_ordinary(piece))
        return n

    def leaves(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each run of LEAF pre-tokens."""
        pieces = self.split.findall(text)
        runs = [pieces[i:i + LEAF] for i in range(0, len(pieces), LEAF)]
        return [sum(map(len, r)) for r in runs], [sum(map(self.count, r)) for r in runs]


@lru_cache(maxsize=1)
def piece_counter(ranks: str) -> PieceCounter:
    return PieceCounter(ranks)


class CountTree:
    """Sums of characters and tokens over the leaves of one text; node i has 2i and 2i + 1 below."""

    def __init__(self, characters: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(characters) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), dtype=np.int64)
        self.sums[self.width:self.width + len(characters)] = np.array([characters, tokens], dtype=np.int64).reshape(2, -1).T
        for level in range(self.width.bit_length() - 2, -1, -1):
            begin = 1 << level
            self.sums[begin:2 * begin] = self.sums[2 * begin:4 * begin].reshape(begin, 2, 2).sum(axis=1)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, position: int) -> tuple[int, int]:
        """The leaf with the character at ``position`` (the last, if beyond), and where it begins."""
        node, begin = 1, 0
        position = max(0, min(position, int(self.sums[1, 0]) - 1))
        while node < self.width:
            node *= 2
            if position - begin >= self.sums[node, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.width, begin

    def replace(self, first: int, stop: int, characters: list[int], tokens: list[int]) -> CountTree:
        """The tree with other leaves in place of first..stop: in place if they fit, else rebuilt."""
        if len(characters) > stop - first:
            leaves = self.sums[self.width:]
            new = np.concatenate([leaves[:first], np.array([characters, tokens]).T, leaves[stop:]])
            new = new[new[:, 0] > 0]
            return CountTree(new[:, 0].tolist(), new[:, 1].tolist())
        nodes = np.arange(self.width + first, self.width + stop)
        self.sums[nodes] = 0
        self.sums[nodes[:len(characters)]] = np.array([characters, tokens], dtype=np.int64).reshape(2, -1).T
        while nodes[0] > 1:
            nodes = np.unique(nodes // 2)
            self.sums[nodes] = self.sums[2 * nodes] + self.sums[2 * nodes + 1]
        return self


def apply_edit(text: str, tree: CountTree, counter: PieceCounter, start: int, removed: int, put: str) -> tuple[str, CountTree, int]:
    """The edited text, its tree, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    stop = min(start + max(removed, 0), len(text))
    edited = text[:start] + put + text[stop:]
    if not text:
        return edited, CountTree(*counter.leaves(edited)), len(edited)
    # A leaf back from the edit's, if the edit touches its first pre-tokens, which the text before may join.
    first, begin = tree.find(start - 1)
    if start - begin <= 2 or sum(1 for _ in counter.split.finditer(text, begin, start)) <= 2:
        first, begin = tree.find(begin - 1)
    moved, (last, old) = len(edited) - len(text), tree.find(stop)
    old += int(tree.sums[tree.width + last, 0])  # the first border behind the edit
    characters, tokens, end, run = [], [], begin, 0
    for piece in counter.split.finditer(edited, begin):
        if run % LEAF == 0:
            characters.append(0)
            tokens.append(0)
        run += 1
        end = piece.end()
        characters[-1] += end - piece.start()
        tokens[-1] += counter.count(piece[0])
        while old + moved < end and last + 1 < tree.width:
            last += 1
            old += int(tree.sums[tree.width + last, 0])
        if old + moved == end:
            break
    else:
        last = tree.width - 1
    return edited, tree.replace(first, last + 1, characters, tokens), end - begin


def build_trees(docs: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Address of each text with its leaves, to be stored and brought up to date by edits."""
    with open(ranks_file, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(ranks.value)
        for batch in batches:
            leaves = [counter.leaves(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "address": batch["address"],
                                "characters": [c for c, _ in leaves], "tokens": [t for _, t in leaves]})

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("address"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(build, f"id {kind}, address long, characters array<int>, tokens array<int>")


def count_after_edits(docs: DataFrame, trees: DataFrame, edits: DataFrame, ranks_file: str, *,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens before and after the edits, edits made, and characters encoded again, for each document.

    ``edits`` has the document's id, number, start, removed (characters) and put (text). Only
    documents with edits meet their text again.
    """
    with open(ranks_file, encoding="ascii") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = piece_counter(ranks.value)
        for batch in batches:
            rows = []
            for doc, text, characters, tokens, changes in batch.itertuples(index=False):
                tree, again = CountTree(list(characters), list(tokens)), 0
                before = tree.tokens
                for change in changes:
                    text, tree, read = apply_edit(text, tree, counter, change["start"], change["removed"], change["put"])
                    again += read
                rows.append((doc, before, tree.tokens, len(changes), again, len(text)))
            yield pd.DataFrame(rows, columns=["id", "tokens_before", "tokens_after", "n_edits", "encoded_again", "characters"])

    change = F.struct("number", F.coalesce("start", F.lit(0)).cast("long").alias("start"),
                      F.coalesce("removed", F.lit(0)).cast("long").alias("removed"), F.coalesce("put", F.lit("")).alias("put"))
    by_doc = edits.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(change)).alias("changes"))
    changed = trees.join(by_doc, "id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("address"), text.alias("text"))
    kind = trees.schema["id"].dataType.simpleString()
    edited = (texts.join(changed.dropDuplicates(["id", "address"]), ["id", "address"])
              .select("id", "text", "characters", "tokens", "changes")
              .mapInPandas(edit, f"id {kind}, tokens_before long, tokens_after long, n_edits long, encoded_again long, characters long"))
    sums = {c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x) for c in ("tokens", "characters")}
    same = trees.join(by_doc.select("id"), "id", "left_anti").select(
        "id", sums["tokens"].alias("tokens_before"), sums["tokens"].alias("tokens_after"), F.lit(0).cast("long").alias("n_edits"),
        F.lit(0).cast("long").alias("encoded_again"), sums["characters"].alias("characters"))
    return edited.unionByName(same).withColumnRenamed("id", id_col)
