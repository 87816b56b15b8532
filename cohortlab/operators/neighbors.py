"""Nearest-neighbour search as Spark jobs, exact and approximate.

The exact search deals candidates to blocks of near rows and keeps each block's smallest and
largest value of every feature. These bounds tell how near a block's rows can be to a query at
best. A query first meets the nearest blocks that hold ``k`` candidates between them; their
distances then rule out most other blocks, and it meets only the rest.

The approximate search deals both sides to hashed buckets instead. A bucket's key joins more
random projections the more rows there are, so buckets don't grow with the table.

Either way, the rows that meet under one key are split into parts of at most ``block_rows`` a
side, and a task computes the distances of one pair of parts with NumPy. Of equal candidates only
those with the smallest ids can be among the nearest, so a table full of copies costs no more.

Distance is the NaN-aware Euclidean distance used for imputation: over the ``s`` of ``p`` features
present in both rows, ``sqrt(p / s * sum of squared differences)``; pairs with ``s = 0`` are
skipped. For complete vectors this is plain Euclidean distance. Equal distances go to the
smaller candidate id.

*Targets* let one search answer several questions: target ``t`` is wanted by a query when its
column in ``want_cols`` is true and served by a candidate when that in ``valid_cols`` is (for
imputation, target ``t`` is feature column ``t`` being missing in the query and present in the
donor).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import checkpoint

#: Cells of one working array of doubles (32 MB), in tasks and for the sample that block borders are fitted on.
MATRIX_CELLS = 4_000_000
#: A query is copied to each block that it meets, so their number is limited whatever the rows.
MAX_BLOCKS = 128
#: Rows that a task deals to blocks, about a second's work. They are few bytes, so Spark alone would leave them all to one task.
TASK_ROWS = 2000
_FOUND = "query_id long, target int, cand_id long, dist double"


def _matrix(rows: pd.Series, dtype: str) -> np.ndarray:
    return np.stack(rows.to_list()).astype(dtype)


def _distances(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """NaN-aware distance between each row of ``q`` and the same row of ``c``; infinite without a common feature."""
    ss, s = np.zeros(len(q)), np.zeros(len(q))
    for x, y in zip(q.T, c.T, strict=True):
        gap = x - y
        both = ~np.isnan(gap)
        ss += np.where(both, gap * gap, 0.0)
        s += both
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(s > 0, np.sqrt(q.shape[1] / s * ss), np.inf)


class _RoughSquares:
    """Squared distances to the rows of ``c`` as matrix products, with a limit of their rounding error.

    Over the features that both rows have, ``(x - y)^2`` adds up to ``x^2 - 2xy + y^2``, where a missing
    value counts as 0 and so does the other row's square. Values are taken from the middle of ``c`` to
    keep the squares small.
    """

    def __init__(self, c: np.ndarray):
        known = ~np.isnan(c)
        self.middle = np.where(known, c, 0.0).sum(axis=0) / np.maximum(known.sum(axis=0), 1)
        y = np.where(known, c - self.middle, 0.0)
        self.known, self.complete = known.T.astype(float), bool(known.all())
        self.right = np.vstack([self.known, y.T, y.T ** 2])
        self.largest = (y ** 2).sum(axis=1).max()

    def to(self, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squares from each row of ``q`` to all rows, and by how much those of a row may be off."""
        known, p = ~np.isnan(q), q.shape[1]
        x = np.where(known, q - self.middle, 0.0)
        squares = np.hstack([x ** 2, -2 * x, known]) @ self.right
        if not (self.complete and known.all()):
            common = known.astype(float) @ self.known
            with np.errstate(divide="ignore", invalid="ignore"):
                squares *= p / common
            squares[common == 0] = np.inf
        return squares, 16 * p * p * np.finfo(float).eps * ((x ** 2).sum(axis=1) + self.largest)


def _nearest_of_part(q: pd.DataFrame, c: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """The ``k`` nearest rows of ``c`` for each row of ``q`` and target that it wants.

    Rough distances leave few candidates, whose exact distances decide.
    """
    found = [pd.DataFrame({"query_id": np.empty(0, "int64"), "target": np.empty(0, "int32"),
                           "cand_id": np.empty(0, "int64"), "dist": np.empty(0)})]
    if q.empty or c.empty:
        return found[0]
    ids, x, valid = c["id"].to_numpy(), _matrix(c["x"], "float64"), _matrix(c["valid"], "bool")
    rough, serving = _RoughSquares(x), [np.flatnonzero(v) for v in valid.T]
    rows = max(1, MATRIX_CELLS // len(c))
    for start in range(0, len(q), rows):
        part = q.iloc[start:start + rows]
        query, want, own = part["id"].to_numpy(), _matrix(part["want"], "bool"), _matrix(part["x"], "float64")
        squares, error = rough.to(own)
        if exclude_self:
            squares[query[:, None] == ids] = np.inf
        for t, columns in enumerate(serving):
            wanting = np.flatnonzero(want[:, t])
            if not len(wanting) or not len(columns):
                continue
            of = squares[wanting] if len(columns) == len(c) else squares[np.ix_(wanting, columns)]
            last = np.partition(of, k - 1, axis=1)[:, k - 1] if k < len(columns) else np.full(len(of), np.inf)
            row, place = np.nonzero((of <= (last + 2 * error[wanting])[:, None]) & np.isfinite(of))
            row, place = wanting[row], columns[place]
            step = max(1, MATRIX_CELLS // x.shape[1])
            dist = np.concatenate([_distances(own[row[i:i + step]], x[place[i:i + step]]) for i in range(0, len(row), step)] or [np.empty(0)])
            order = np.lexsort((ids[place], dist, row))
            row, place, dist = row[order], place[order], dist[order]
            first = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append(pd.DataFrame({"query_id": query[row[first]], "target": np.full(int(first.sum()), t, "int32"),
                                       "cand_id": ids[place[first]], "dist": dist[first]}))
    return pd.concat(found, ignore_index=True)


def _meet(q: DataFrame, c: DataFrame, k: int, exclude_self: bool, block_rows: int, compared: Accumulator | None) -> DataFrame:
    """The ``k`` nearest candidates among those with the query's ``grp``, for each pair of parts.

    Both sides of a group are dealt to parts by its measured size, so only the rows of large
    groups are copied.
    """
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("grp").agg(F.ceil(F.count("*") / F.lit(float(block_rows))).cast("int").alias(name))

    sizes = parts(q, "q_parts").join(parts(c, "c_parts"), "grp")

    def deal(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(sizes, "grp").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1))).drop("q_parts", "c_parts"))

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if compared is not None:
            compared.add(len(left) * len(right))
        return _nearest_of_part(left, right, k, exclude_self)

    keys = ["grp", "q", "c"]
    return deal(q, "q", "c").groupBy(*keys).cogroup(deal(c, "c", "q").groupBy(*keys)).applyInPandas(nearest, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id", "target").orderBy("dist", "cand_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


class Splits(NamedTuple):
    """A tree that deals rows to blocks: up to ``value`` of ``feature`` to the left, a missing value too."""

    feature: np.ndarray
    value: np.ndarray
    #: Where rows go on to the left and right; for a block, its number is on the left and its feature is -1.
    left: np.ndarray
    right: np.ndarray

    def blocks(self, x: np.ndarray) -> np.ndarray:
        x, at = np.where(np.isnan(x), -np.inf, x), np.zeros(len(x), dtype=np.int64)
        while (open_ := np.flatnonzero(self.feature[at] >= 0)).size:
            node = at[open_]
            below = x[open_, self.feature[node]] <= self.value[node]
            at[open_] = np.where(below, self.left[node], self.right[node])
        return self.left[at]


def fit_splits(x: np.ndarray, blocks: int) -> Splits:
    """Halve the rows at the median of their widest feature until they fit in about ``blocks`` blocks."""
    least = np.where(np.isnan(x), np.inf, x).min(axis=0, initial=np.inf)
    filled = np.where(np.isnan(x), np.where(np.isfinite(least), least - 1, 0.0), x)
    nodes, todo, made = [[-1, 0.0, 0, 0]], [(0, np.arange(len(x)))], 0
    while todo:
        node, rows = todo.pop()
        values = filled[rows]
        feature = int(np.argmax(values.var(axis=0))) if len(rows) > max(1, len(x) // blocks) else 0
        along = np.sort(values[:, feature]) if x.size else np.empty(0)
        if len(rows) <= max(1, len(x) // blocks) or along[0] == along[-1]:
            nodes[node] = [-1, 0.0, made, 0]
            made += 1
            continue
        middle = np.median(along)
        value = middle if middle < along[-1] else along[along < middle][-1]  # so that both sides hold rows
        below = values[:, feature] <= value
        nodes[node] = [feature, value, len(nodes), len(nodes) + 1]
        todo += [(len(nodes), rows[below]), (len(nodes) + 1, rows[~below])]
        nodes += [[], []]
    return Splits(*(np.array(column) for column in zip(*nodes, strict=True)))


class Bounds(NamedTuple):
    """What each block holds, one row a block."""

    block: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Rows with each feature, all rows, and rows that serve each target.
    present: np.ndarray
    rows: np.ndarray
    serving: np.ndarray

    def least_distances(self, x: np.ndarray) -> np.ndarray:
        """How near each block's rows can be to each row of ``x`` at best."""
        ss = np.zeros((len(x), len(self.block)))
        complete = self.present == self.rows[:, None]
        for j, value in enumerate(x.T):
            gap = np.maximum(self.low[:, j] - value[:, None], value[:, None] - self.high[:, j])
            ss += np.where(complete[:, j] & (gap > 0), gap, 0.0) ** 2
        common = (~np.isnan(x)).astype(float) @ (self.present > 0).T
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(common > 0, np.sqrt(x.shape[1] / common * ss), np.inf)

    def to_visit(self, x: np.ndarray, want: np.ndarray, k: int, radius: np.ndarray | None) -> np.ndarray:
        """Whether each row of ``x`` meets each block: first the nearest with ``k`` candidates, then others within ``radius``."""
        least = self.least_distances(x)
        if not len(self.block):
            return np.zeros(least.shape, dtype=bool)
        order = np.argsort(least, axis=1, kind="stable")
        held = np.cumsum(self.serving[order], axis=1)
        enough = np.where(want[:, None], held >= k, True).all(axis=2)
        nearest = np.empty(least.shape, dtype=bool)
        # Blocks up to the one that makes it enough.
        np.put_along_axis(nearest, order, np.concatenate([np.ones((len(x), 1), bool), ~enough[:, :-1]], axis=1), axis=1)
        if radius is None:
            return nearest & np.isfinite(least)
        # Bounds and distances are rounded differently.
        return ~nearest & np.isfinite(least) & (least <= radius[:, None] * (1 + 1e-9))


def _fit_blocks(c: DataFrame, p: int, targets: int) -> tuple[DataFrame, Bounds]:
    """All candidates with their block, and what each holds; borders come from a sample of about MATRIX_CELLS values at most."""
    n = c.count()
    sample = c.select("x") if n * p <= MATRIX_CELLS else c.select("x").sample(MATRIX_CELLS / (n * p), seed=0)
    rows = sample.toPandas()["x"]
    splits = fit_splits(_matrix(rows, "float64") if len(rows) else np.empty((0, p)), min(MAX_BLOCKS, math.isqrt(n) or 1))

    @F.pandas_udf("int")
    def block(x: pd.Series) -> pd.Series:
        return pd.Series(splits.blocks(_matrix(x, "float64")) if len(x) else [], dtype="int32")

    def each(name: str, of: int, value) -> F.Column:
        return F.array(*[value(F.col(name)[j]) for j in range(of)])

    dealt = checkpoint(_in_tasks(c, n).withColumn("grp", block("x")))
    known = F.transform("x", lambda v: F.nullif(v, F.lit(float("nan"))))
    found = dealt.withColumn("known", known).groupBy("grp").agg(
        each("known", p, F.min).alias("low"), each("known", p, F.max).alias("high"), each("known", p, F.count).alias("present"),
        F.count("*").alias("rows"), each("valid", targets, F.count_if).alias("serving")).toPandas()
    shapes = {"low": p, "high": p, "present": p, "serving": targets}
    return dealt, Bounds(found["grp"].to_numpy(), *(
        (_matrix(found[f], "float64") if len(found) else np.empty((0, shapes[f]))) if f in shapes else found[f].to_numpy()
        for f in Bounds._fields[1:]))


def _in_tasks(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows, spread over as many tasks as they are worth."""
    return rows.repartition(n // TASK_ROWS + 1, "id")


def copies_for_blocks(part: pd.DataFrame, meets: np.ndarray, blocks: np.ndarray, cells: int = MATRIX_CELLS) -> Iterator[pd.DataFrame]:
    """A copy of each row for each block that it meets, in frames of at most ``cells`` feature values."""
    row, block = np.nonzero(meets)
    most = max(1, cells // max(1, len(part["x"].iloc[0])))
    for i in range(0, len(row), most):
        yield part[["id", "x", "want"]].iloc[row[i:i + most]].assign(grp=blocks[block[i:i + most]])


def _with_blocks(q: DataFrame, n: int, bounds: Bounds, k: int) -> DataFrame:
    """One row for each block that one of the ``n`` queries meets; with a column ``radius``, those of the second visit."""
    second = "radius" in q.columns

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = max(1, MATRIX_CELLS // max(1, bounds.serving.size))
        for frame in frames:
            for start in range(0, len(frame), rows):
                part = frame.iloc[start:start + rows]
                meets = bounds.to_visit(_matrix(part["x"], "float64"), _matrix(part["want"], "bool"), k,
                                        part["radius"].to_numpy() if second else None)
                yield from copies_for_blocks(part, meets, bounds.block)

    return _in_tasks(q, n).mapInPandas(visits, "id long, x array<double>, want array<boolean>, grp int")


def nearest_neighbors(queries: DataFrame, candidates: DataFrame, id_col: str,
                      feature_cols: Sequence[str], k: int,
                      want_cols: Sequence[str] | None = None, valid_cols: Sequence[str] | None = None,
                      exclude_self: bool = False, block_rows: int = 16384,
                      group_col: str | None = None, compared: Accumulator | None = None) -> DataFrame:
    """The ``k`` nearest candidates per query and target, exactly.

    Returns ``query_id, target, cand_id, dist, rank`` (rank from 1) with at most ``k``
    rows per (query, target).  ``want_cols`` / ``valid_cols`` are boolean columns, one
    per target; without them there is a single target 0 that every row wants and serves.
    With ``group_col`` only rows of the same group are compared (a row may sit in
    several groups).  ``compared`` adds up the pairs whose distance was computed.
    """
    def side(rows: DataFrame, flags: Sequence[str] | None, name: str) -> DataFrame:
        nan = F.lit(float("nan"))
        return rows.select(
            F.col(id_col).cast("bigint").alias("id"), *([F.col(group_col).alias("grp")] if group_col else []),
            F.array(*[F.coalesce(F.col(c).cast("double"), nan) for c in feature_cols]).alias("x"),
            F.array(*[F.coalesce(F.col(c), F.lit(False)) for c in flags] if flags else [F.lit(True)]).alias(name))

    enough = k + exclude_self
    q = side(queries, want_cols, "want").where(F.exists("want", lambda w: w))
    c = side(candidates, valid_cols, "valid")
    copies = Window.partitionBy(*(["grp"] if group_col else []), "x", "valid").orderBy("id")
    c = c.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= enough).drop("copy")
    if group_col:
        return _ranked(_meet(q, c, k, exclude_self, block_rows, compared).dropDuplicates(["query_id", "target", "cand_id"]), k)
    q, c = checkpoint(q), checkpoint(c)
    c, bounds = _fit_blocks(c, len(feature_cols), len(valid_cols or [0]))
    n = q.count()
    first = checkpoint(_ranked(_meet(_with_blocks(q, n, bounds, enough), c, k, exclude_self, block_rows, compared), k).drop("rank"))
    # Within the distance of the last neighbour found there may be nearer ones; if some are lacking, anywhere.
    full = first.groupBy("query_id", "target").agg(F.max("dist").alias("last"), F.count("*").alias("n")).where(F.col("n") == k)
    reach = full.groupBy("query_id").agg(F.max("last").alias("last"), F.count("*").alias("served"))
    wanted = F.size(F.filter("want", lambda w: w))
    radius = F.when(F.col("served") == wanted, F.col("last")).otherwise(float("inf"))
    again = q.join(reach, F.col("id") == F.col("query_id"), "left").select("id", "x", "want", radius.alias("radius"))
    return _ranked(first.unionByName(_meet(_with_blocks(again, n, bounds, enough), c, k, exclude_self, block_rows, compared)), k)


class Projection(NamedTuple):
    """A random direction, cut into intervals of ``width`` from ``offset`` on."""

    direction: list[float]
    offset: float
    width: float

    def interval(self, cols: Sequence[str]) -> F.Column:
        along = sum((F.lit(w) * F.col(c).cast("double") for w, c in zip(self.direction, cols, strict=True)), F.lit(self.offset))
        return F.floor(along / F.lit(self.width))


def bucket_keys(rows: DataFrame, hash_cols: Sequence[str], tables: int, bucket_rows: int, width_factor: float,
                seed: int) -> list[list[Projection]]:
    """The projections that make up the key of each hash table.

    An interval is as wide as ``width_factor`` times the standard deviation along its direction,
    which cuts the rows into about four. One more projection is added for every fourfold of
    ``bucket_rows``, so buckets keep their size. Neighbours come closer as rows grow, so they still tend
    to share a bucket of one table at least.
    """
    rng = np.random.default_rng(seed)
    length = max(1, round(math.log(max(1, rows.count()) / bucket_rows, 4)))
    directions = rng.normal(size=(tables * length, len(hash_cols))).tolist()
    plain = [Projection(d, 0.0, 1.0) for d in directions]
    spread = [F.stddev_pop(sum((F.lit(w) * F.col(c).cast("double") for w, c in zip(p.direction, hash_cols, strict=True)), F.lit(0.0)))
              for p in plain]
    widths = [max((s or 0.0) * width_factor, 1e-12) for s in rows.agg(*[s.alias(f"s{i}") for i, s in enumerate(spread)]).first()]
    made = [Projection(d, float(rng.uniform(0, w)), w) for d, w in zip(directions, widths, strict=True)]
    return [made[i:i + length] for i in range(0, len(made), length)]


def with_buckets(rows: DataFrame, hash_cols: Sequence[str], keys: list[list[Projection]]) -> DataFrame:
    """One row per hash table, with its key as ``bucket``. ``hash_cols`` must be complete."""
    return rows.withColumn("bucket", F.explode(F.array(*[
        F.xxhash64(F.lit(table), *[p.interval(hash_cols) for p in key]) for table, key in enumerate(keys)])))


def approximate_nearest_neighbors(queries: DataFrame, candidates: DataFrame, id_col: str,
                                  feature_cols: Sequence[str], hash_cols: Sequence[str], k: int,
                                  want_cols: Sequence[str] | None = None, valid_cols: Sequence[str] | None = None,
                                  tables: int = 8, width_factor: float = 1.0, seed: int = 42,
                                  block_rows: int = 16384, bucket_rows: int = 2000,
                                  compared: Accumulator | None = None) -> DataFrame:
    """Neighbours searched among rows sharing a hash bucket, exact search for the rest.

    Candidates are the rows that share at least one bucket with the query.  A (query, target)
    that finds fewer than ``k`` candidates there is answered by the exact search, so no query
    ends with fewer donors than the exact method gives.
    """
    keys = bucket_keys(candidates, hash_cols, tables, bucket_rows, width_factor, seed)
    found = checkpoint(nearest_neighbors(
        with_buckets(queries, hash_cols, keys), with_buckets(candidates, hash_cols, keys), id_col, feature_cols, k,
        want_cols, valid_cols, block_rows=block_rows, group_col="bucket", compared=compared))
    served = found.where(F.col("rank") == k).groupBy("query_id").agg(F.collect_set("target").alias("served"))
    lacking = queries.join(served, F.col(id_col).cast("bigint") == F.col("query_id"), "left")
    retry = [(F.coalesce(F.col(c), F.lit(False)) if want_cols else F.lit(True))
             & ~F.coalesce(F.array_contains("served", t), F.lit(False)) for t, c in enumerate(want_cols or [""])]
    names = [f"_retry{t}" for t in range(len(retry))]
    lacking = lacking.select(id_col, *feature_cols, *[r.alias(n) for r, n in zip(retry, names, strict=True)])
    exact = nearest_neighbors(lacking.where(" OR ".join(names)), candidates, id_col, feature_cols, k, names, valid_cols,
                              block_rows=block_rows, compared=compared)
    short = exact.select("query_id", "target").distinct()
    return found.join(short, ["query_id", "target"], "left_anti").unionByName(exact)
