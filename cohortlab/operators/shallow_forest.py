"""Class-weighted random forests of shallow trees, grown over many rows.

Values are kept as one byte each, twice the number of their bin plus the row's class. A level of all trees takes one pass
over the rows: tasks count the classes in each bin of each node, and Spark brings a tree's counts
together and picks its splits. The driver gets a few numbers for each node, whatever the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil, exp, factorial, sqrt

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.hashing import hash_order
from cohortlab.operators.prepare import balanced_class_weights
from cohortlab.session import checkpoint

BINS = 64
#: Rows whose values place the borders between bins. All rows grow the trees.
BORDER_ROWS = 20_000
#: Most tasks that count for a forest, each of which sends its counts once a level, and rows that are worth one more.
TASKS, TASK_ROWS = 32, 25_000
#: Rows that a task counts at once.
BLOCK = 65_536
#: How often a bag holds a row, by a random number of 16 bits: once on average, as in a draw with replacement.
_TIMES = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]), (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _walk(values: np.ndarray, begins: np.ndarray, column: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Each row's node on the level after ``levels`` splits of one tree; a row's values begin at ``begins``."""
    node = np.zeros(len(begins), np.intp)
    for _ in range(levels):
        right = values.take(begins + column.take(node)) > cut.take(node)
        node += node + 1 + right
    return node - (2**levels - 1)


def _candidates(seed: int, tree: int, level: int, columns: int) -> np.ndarray:
    """The columns that each node of a level may split on, about the square root of their number."""
    order = np.random.default_rng([seed, tree, level]).random((2**level, columns)).argsort(axis=1)
    return order[:, :ceil(sqrt(columns))]


def best_splits(counts: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Candidate, last bin on the left, and share of class 1 on either side, for the purest split of each node.

    ``counts`` has the rows by node, candidate, bin and class. A node that no candidate makes
    purer keeps its rows on the left.
    """
    left = counts.cumsum(axis=2)
    total = left[:, :1, -1:]
    sides = np.stack([left, total - left]) * weights
    size = sides.sum(axis=-1)
    with np.errstate(invalid="ignore", divide="ignore"):
        purity = np.where(size > 0, (sides**2).sum(axis=-1) / size, 0).sum(axis=0)
        share = np.where(size > 0, sides[..., 1] / size, 0)
    # The last bin has every row on the left, which is no split.
    whole = purity[:, 0, -1]
    purity = purity[:, :, :-1].reshape(len(counts), -1)
    best, node = purity.argmax(axis=1), np.arange(len(counts))
    splits = purity[node, best] > whole * (1 + 1e-9)
    candidate = np.where(splits, best // (BINS - 1), 0)
    cut = np.where(splits, best % (BINS - 1), BINS - 1)
    return candidate, cut, share[0, node, candidate, cut], share[1, node, candidate, cut]


@dataclass
class ShallowForest:
    """Trees as arrays by tree and node, where node i splits into 2i + 1 and 2i + 2; ``cut`` is the largest byte on the left."""

    features: list[str]
    borders: list[np.ndarray]
    column: np.ndarray
    cut: np.ndarray
    share: np.ndarray

    def bytes(self, frame: pd.DataFrame) -> np.ndarray:
        """Twice the bin of each value; a value on a border belongs below it."""
        return 2 * np.column_stack([np.searchsorted(b, frame[f].to_numpy(float)) for f, b in zip(self.features, self.borders, strict=True)]).astype(np.uint8)

    def score(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """``key`` and the probability of class 1, the mean over the trees."""
        sent, key = rows.sparkSession.sparkContext.broadcast(self), list(key)

        def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            forest = sent.value
            levels = forest.share.shape[1].bit_length() - 1
            for frame in frames:
                values = forest.bytes(frame)
                begins = np.arange(len(values)) * values.shape[1]
                total = np.zeros(len(values))
                for column, cut, share in zip(forest.column, forest.cut, forest.share, strict=True):
                    total += share.take(_walk(values.ravel(), begins, column, cut, levels))
                yield frame[key].assign(score=total / len(forest.share))

        kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in key)
        return rows.select(*key, *[f for f in self.features if f not in key]).mapInPandas(score, f"{kinds}, score double")


def fit_shallow_forest(train: DataFrame, features: Sequence[str], label: str, key: Sequence[str], *, trees: int = 100,
                       depth: int = 8, seed: int = 42) -> ShallowForest:
    """Grow ``trees`` trees on bags of all rows, with classes 0 and 1 weighted to count alike.

    ``features`` must be complete. The same rows and seed give the same forest: rows are dealt out by ``key`` and sorted.
    """
    spark, features, width = train.sparkSession, list(features), len(features)
    train = train.select(*dict.fromkeys([*key, *features, label]))
    weights = np.ones(2)
    for r in balanced_class_weights(train, label).collect():
        weights[int(r[label])] = r["weight"]
    some = train.orderBy(hash_order(seed, "borders", *key), *train.columns).limit(BORDER_ROWS).toPandas()
    borders = [np.unique(np.quantile(some[f].to_numpy(float), np.arange(1, BINS) / BINS, method="lower")) for f in features]
    forest = ShallowForest(features, borders, *(np.zeros((trees, 2**depth - 1), np.intp) for _ in range(2)), np.zeros((trees, 2**depth)))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, number = np.zeros((0, width), np.uint8), TaskContext.get().partitionId() << 32
        for frame in frames:
            rows = np.vstack([rows, forest.bytes(frame) + frame[label].to_numpy(np.uint8)[:, None]])
            while len(rows) >= BLOCK:
                yield pd.DataFrame({"number": [number], "rows": [rows[:BLOCK].tobytes()]})
                rows, number = rows[BLOCK:], number + 1
        if len(rows):
            yield pd.DataFrame({"number": [number], "rows": [rows.tobytes()]})

    tasks = min(TASKS, train.count() // TASK_ROWS + 1)
    dealt = train.repartition(tasks, *key).sortWithinPartitions(*train.columns)
    blocks = checkpoint(dealt.mapInPandas(pack, "number long, rows binary"))

    for level in range(depth):
        sent = spark.sparkContext.broadcast((forest.column, forest.cut))

        def count(frames: Iterator[pd.DataFrame], level=level, sent=sent) -> Iterator[pd.DataFrame]:
            may = [_candidates(seed, tree, level, width) for tree in range(trees)]
            counts = np.zeros((trees, may[0].shape[1], 2**level * BINS * 2))
            for frame in frames:
                for number, packed in zip(frame["number"], frame["rows"], strict=True):
                    values = np.frombuffer(packed, np.uint8)
                    n = len(values) // width
                    for tree, (column, cut) in enumerate(zip(*sent.value, strict=True)):
                        drawn = _TIMES.take(np.random.default_rng([seed, tree, number]).integers(0, 2**16, n, np.uint16))
                        rows = np.flatnonzero(drawn)
                        begins, times = rows * width, drawn[rows].astype(float)
                        node = _walk(values, begins, column, cut, level)
                        first = node * (BINS * 2)
                        for found, columns in zip(counts[tree], may[tree].T, strict=True):
                            cell = first + values.take(begins + columns.take(node))
                            found += np.bincount(cell, times, len(found))
            yield pd.DataFrame({"tree": np.arange(trees), "counts": [c.astype(np.int32).tobytes() for c in counts]})

        def split(of: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            tree = int(of[0])
            may = _candidates(seed, tree, level, width)
            counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in parts["counts"])
            candidate, cut, *shares = best_splits(counts.reshape(may.shape[1], -1, BINS, 2).swapaxes(0, 1), weights)
            return pd.DataFrame({"tree": [tree], "column": [may[np.arange(len(may)), candidate]], "cut": [2 * cut + 1],
                                 "share": [np.column_stack(shares).ravel()]})

        counted = blocks.mapInPandas(count, "tree int, counts binary").groupBy("tree")
        nodes = slice(2**level - 1, 2**(level + 1) - 1)
        for r in counted.applyInPandas(split, "tree int, column array<int>, cut array<int>, share array<double>").collect():
            forest.column[r.tree, nodes], forest.cut[r.tree, nodes] = r.column, r.cut
            if level == depth - 1:
                forest.share[r.tree] = r.share
    return forest
