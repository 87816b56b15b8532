"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is turned by the same random rotation and reduced to the signs of its components,
packed into ``CODE_BITS`` bits, and one correction factor. Signs and factor estimate the cosine
with a query, with a known error bound; only vectors whose upper bound reaches the k-th best
lower bound are compared exactly, in double precision on the original components.

Equal vectors are searched once and stand for the smallest of their ids, one more than asked
for, since no other id can be among the nearest. Queries and candidates meet in pairs of
blocks of bounded size, and a pair returns only its best few for each query.

Vectors that are null, zero or hold null or non-finite components take no part, and vectors
are compared with those of their own length only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

CODE_BITS = 512
#: Standard errors that the bounds allow for.
CONFIDENCE = 3.0
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192
_SLICE = 128


@lru_cache(maxsize=4)
def _rotation(dim: int) -> np.ndarray:
    """Orthonormal columns that spread ``dim`` components over the bits of a code."""
    bits = max(CODE_BITS, -(-dim // 8) * 8)
    q, _ = np.linalg.qr(np.random.default_rng(29).standard_normal((bits, dim)))
    return q.T.astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack vectors, scaled by a power of two against overflow, with their codes and factors."""
    for batch in batches:
        for _, rows in batch.groupby("dim"):
            vectors = np.stack(rows["vector"].to_list()).astype(np.float64)
            vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
            turned = _unit(vectors) @ _rotation(vectors.shape[1])
            yield pd.DataFrame({
                "lead": rows["lead"].to_numpy(), "ids": rows["ids"].to_list(), "dim": rows["dim"].to_numpy(),
                "vector": [v.tobytes() for v in vectors], "code": [c.tobytes() for c in np.packbits(turned > 0, axis=1)],
                "factor": np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])})


def _best(k: int, queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` best candidates of each query, by exact cosine and then by smallest id."""
    rows = []
    if len(queries) and len(found):
        vectors = np.frombuffer(b"".join(found["vector"])).reshape(len(found), -1)
        signs = np.unpackbits(np.frombuffer(b"".join(found["code"]), np.uint8).reshape(len(found), -1), axis=1)
        bits, factor = signs.shape[1], found["factor"].to_numpy(np.float32)
        signs = (signs.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(bits))
        slack = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0) / (bits - 1)) / factor + np.float32(1e-5)
        lengths, least = np.sqrt((vectors * vectors).sum(axis=1)), np.array([i[0] for i in found["ids"]])
        wanted = np.frombuffer(b"".join(queries["vector"])).reshape(len(queries), -1)
        for begin in range(0, len(wanted), _SLICE):
            part = wanted[begin:begin + _SLICE]
            estimate = (_unit(part) @ _rotation(part.shape[1])) @ signs.T / factor
            low = estimate - slack
            floor = np.partition(low, -k, axis=1)[:, -k] if k < len(found) else np.full(len(part), -np.inf)
            for i, query in enumerate(part):
                near = np.flatnonzero(estimate[i] + slack >= floor[i])
                dots = (vectors[near] * query).sum(axis=1)
                scores = dots / (lengths[near] * np.sqrt((query * query).sum()))
                order = np.lexsort((least[near], -scores))[:k]
                rows.append((np.full(len(order), begin + i), near[order], scores[order]))
    at, near, scores = (np.concatenate(c) for c in zip(*rows, strict=True)) if rows else (np.zeros(0, int),) * 3
    return pd.DataFrame({"query": queries["lead"].to_numpy()[at], "ids": found["ids"].to_numpy()[near],
                         "score": np.asarray(scores, dtype=np.float64)})


def nearest(vectors: DataFrame, is_query: Column, k: int, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank from 1, the neighbour's id and score: the ``k`` nearest of each query row.

    A query isn't its own neighbour; ids are whole numbers. Equal scores go by smallest id.
    """
    spark, root = vectors.sparkSession, new_run_dir(vectors.sparkSession, "nearest")
    usable = F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(F.coalesce(usable, F.lit(False)))
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = (rows.distinct().withColumn("turn", turn).where(F.col("turn") <= k + 1)
                .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                .select(F.col("ids")[0].alias("lead"), "ids", F.size("vector").alias("dim"), "vector"))
    coded = distinct.mapInPandas(_encode, "lead long, ids array<long>, dim int, vector binary, code binary, factor double")
    coded = materialize_stage(coded, f"{root}/codes")
    leads = rows.groupBy("vector").agg(F.min("id").alias("lead"))
    asking = rows.where("asks").select("id", "vector").distinct().join(leads, "vector").select("id", "lead")
    asking = materialize_stage(asking, f"{root}/queries")
    wanted = spark.read.parquet(f"{root}/codes").join(asking.select("lead").distinct(), "lead", "left_semi")
    n_query, n_found = (-(-df.count() // most) or 1 for df, most in ((wanted, QUERY_BLOCK), (coded, CANDIDATE_BLOCK)))

    def blocks(df: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("lead"), F.lit(n)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["dim", "query_block", "found_block"]
    pairs = (blocks(wanted.select("lead", "dim", "vector"), "query_block", n_query, "found_block", n_found).groupBy(*keys)
             .cogroup(blocks(coded, "found_block", n_found, "query_block", n_query).groupBy(*keys)))
    best = pairs.applyInPandas(lambda q, c: _best(k + 1, q, c), "query long, ids array<long>, score double")
    order = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    top = (best.select("query", "score", F.explode("ids").alias("id")).withColumn("order", order).where(F.col("order") <= k + 1)
           .groupBy(F.col("query").alias("lead"))
           .agg(F.array_sort(F.collect_list(F.struct("order", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (asking.join(top, "lead").select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias(id_col), F.col("n.score").alias("score")))
