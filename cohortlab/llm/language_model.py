"""Score texts with a causal self-attention model over subword ids, and with word frequencies.

Learning documents give all their words to the frequency table and all their subwords to the
model, in consecutive passages. The model is trained in rounds: every task improves a copy on
its share of the passages, and the copies are averaged. Each passage serves one round. Scoring cuts
the passages of whole texts into overlapping windows in which each subword is scored once, with
the ones before it as context. Texts are encoded once, for both.

The frequency table may hold any number of words. Words frequent enough that there can't be
more than ``FREQUENT`` of them are broadcast; the others are looked up by a join.

Null and empty texts consist of their end alone. Without learning documents, every word and
subword is unknown and all are equally likely.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm import attention
from cohortlab.llm.text import annotate, slice_hashes, split_words
from cohortlab.llm.tokens import word_encoder
from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

FREQUENT = 2_000_000
#: Subwords of a passage, whole windows of them. All but a text's first also repeat the window before, as context.
PASSAGE = 32 * attention.SCORED
ROUNDS, PASSAGES_PER_TASK, LEAST_TASKS, LEAST_STEPS, BATCH = 3, 12288, 4, 150, 256
#: More passes over few passages would learn them by heart.
MOST_PASSES = 40
_PART = 4096
#: Bytes of text encoded at once; each distinct word among them is encoded once. A task takes about 30 times as much memory.
ENCODED_BYTES = 4 << 20
#: Passages and windows scored at once.
SCORED_PASSAGES, SCORED_WINDOWS = 1024, 256


def count_words(texts: DataFrame) -> DataFrame:
    """Hash and count of each word of ``texts(text)``, summed in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                words = split_words(batch.column(0).slice(begin, 256).to_pylist())
                found, n = np.unique(slice_hashes(words.data, words.starts, words.ends), return_counts=True)
                hashes, counts = np.concatenate([hashes, found]), np.concatenate([counts, n])
            hashes, at = np.unique(hashes, return_inverse=True)
            counts = np.bincount(at, counts, minlength=len(hashes)).astype(np.int64)
            if len(hashes) > 2_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])
                hashes, counts = hashes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return texts.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Numbers of the subwords that occur in learning texts by falling frequency, of all others, and of the end."""

    def __init__(self, counts: dict[int, int], size: int):
        order = sorted(counts, key=lambda i: (-counts[i], i))
        self.other, self.end, self.start = len(order), len(order) + 1, len(order) + 2
        self.number = np.full(size + 1, self.other, dtype=np.int32)
        self.number[order] = np.arange(len(order))
        self.number[size] = self.end
        self.log_other = -np.log(max(1, size - len(order)))
        self.counts = np.array([*(counts[i] for i in order), 1, 1], dtype=float)

    def windows(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows over the numbers of the texts' ids, each text followed by its end."""
        ends = np.cumsum(counts)
        return attention.windows(np.insert(self.number[ids], ends, self.end), counts + 1, self.start)

    def passage_windows(self, passages: list[bytes], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same windows from passages, each the ``at``-th of its text."""
        kind = np.min_scalar_type(len(self.number) - 1)
        lengths = np.array([len(p) for p in passages]) // kind.itemsize
        inputs, targets = attention.windows(self.number[np.frombuffer(b"".join(passages), kind)], lengths, self.start)
        n = -(-lengths // attention.SCORED)
        own = np.ones(len(inputs), dtype=bool)
        own[(np.cumsum(n) - n)[at > 0]] = False
        return inputs[own], targets[own]


def cut_passages(ids: np.ndarray, lengths: np.ndarray, end: int) -> list[list[bytes]]:
    """The consecutive passages of each text, whose ids are followed by ``end``, the largest number that occurs."""
    ends = np.cumsum(lengths)
    packed = np.insert(ids, ends, end).astype(np.min_scalar_type(end))
    texts = np.split(packed, (ends + np.arange(1, len(ends) + 1))[:-1])
    return [[t[max(0, i - attention.SCORED):i + PASSAGE].tobytes() for i in range(0, len(t), PASSAGE)] for t in texts]


def count_subwords(passages: DataFrame, size: int) -> dict[int, int]:
    """How often each subword under ``size`` occurs in the texts of ``passages(at, ids)``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(size + 1, np.int64)
        for batch in batches:
            for at, ids in zip(batch["at"], batch["ids"], strict=True):
                own = np.frombuffer(ids, np.min_scalar_type(size))[attention.SCORED if at else 0:]
                np.add.at(sums, own, 1)
        some = np.flatnonzero(sums[:size])
        yield pd.DataFrame({"id": some, "n": sums[some]})

    found = passages.select("at", "ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in found.collect()}


def _flat(model: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([v.ravel() for v in model.values()])


def _shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    ends = np.cumsum([v.size for v in like.values()])
    parts = np.split(flat[:ends[-1]].astype(np.float32), ends[:-1])
    return {k: p.reshape(v.shape) for (k, v), p in zip(like.items(), parts, strict=True)}


def fit(passages: DataFrame, definition: str) -> tuple[Vocabulary, dict[str, np.ndarray]]:
    """Train on ``passages(at, ids, turn)``: place in the text, subwords, and the round that the passage serves.

    The driver gets the averaged model and a count for each subword.
    """
    spark = passages.sparkSession
    size = word_encoder(definition).vocabulary_size
    counts = count_subwords(passages, size)
    vocabulary = Vocabulary(counts, size)
    model = attention.new_model(vocabulary.counts)
    tasks = max(LEAST_TASKS, -(-passages.count() // PASSAGES_PER_TASK))
    for turn in range(ROUNDS if counts else 0):
        sent = spark.sparkContext.broadcast(pickle.dumps((vocabulary, model)))

        def improve(batches: Iterator[pd.DataFrame], sent=sent, turn=turn) -> Iterator[pd.DataFrame]:
            rows = [row for batch in batches for row in zip(batch["at"], batch["ids"], strict=True)]
            if rows:
                vocabulary, model = pickle.loads(sent.value)
                inputs, targets = vocabulary.passage_windows([ids for _, ids in rows], np.array([at for at, _ in rows]))
                once = len(inputs) // BATCH + 1  # steps that show every window once
                steps = max(once, min(LEAST_STEPS, MOST_PASSES * once))
                flat = _flat(attention.train(model, inputs, targets, steps, batch=BATCH, rate=0.04 / (1 + turn), seed=turn))
                parts = np.append(flat, np.zeros(-len(flat) % _PART, np.float32)).reshape(-1, _PART)
                yield pd.DataFrame({"part": np.arange(len(parts)), "numbers": list(parts)})

        share = passages.where(F.col("turn") == turn).select("at", "ids").repartition(tasks)
        trained = share.mapInPandas(improve, "part int, numbers array<float>")
        mean = trained.groupBy("part").agg(vector_to_array(Summarizer.mean(array_to_vector("numbers"))).alias("mean"))
        parts = sorted(mean.collect())
        if parts:
            model = _shaped(np.concatenate([np.array(p["mean"]) for p in parts]), model)
    return vocabulary, model


def _look_up(words: pa.Array, hashes: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of distinct words: hash, log10 of the count plus one, if frequent, and whether it is, and isn't, frequent."""
    split = split_words(words.to_pylist())
    real = np.diff(split.first) == 1  # all but the empty word
    h = np.zeros(len(words), np.uint64)
    h[real] = slice_hashes(split.data, split.starts, split.ends)
    if not len(hashes):
        return h, np.zeros(len(h)), np.zeros(len(h), bool), real
    at = np.minimum(np.searchsorted(hashes, h), len(hashes) - 1)
    frequent = real & (hashes[at] == h)
    return h, np.where(frequent, logs[at], 0), frequent, real & ~frequent


def _reader(definition: str, hashes: np.ndarray, logs: np.ndarray) -> Callable:
    """Counts and logs of the words of texts, and the passages of their subwords."""
    encoder = word_encoder(definition)

    def read(texts: list[str | None]) -> list:
        # The other separators of words are white space to the tokenizer as well.
        spaced = [(t or "").replace("\t", " ").replace("\r", " ").replace("\v", " ").replace("\f", " ") for t in texts]
        distinct, words, counts = encoder.split(spaced)
        h, log, frequent, rare = (column[words] for column in _look_up(distinct, hashes, logs))
        text, n = np.repeat(np.arange(len(texts)), counts), len(texts)
        n_frequent, n_rare = np.bincount(text[frequent], minlength=n), np.bincount(text[rare], minlength=n)
        passages = cut_passages(*encoder.ids(distinct, words, counts), encoder.vocabulary_size)
        return [n_frequent + n_rare + 1, n_frequent, np.bincount(text, log, minlength=n),
                np.split(h[rare].view(np.int64), np.cumsum(n_rare)[:-1]), passages]

    return read


def score_passages(vocabulary: Vocabulary, model: dict[str, np.ndarray], passages: list[bytes], at: np.ndarray) -> np.ndarray:
    """Log10 probability of each passage, the ``at``-th of its text, after what comes before it."""
    inputs, targets = vocabulary.passage_windows(passages, at)
    log_p = np.concatenate([attention.log_probabilities(model, inputs[i:i + SCORED_WINDOWS], targets[i:i + SCORED_WINDOWS]).sum(axis=1)
                            for i in range(0, len(inputs), SCORED_WINDOWS)])
    log_p += (targets == vocabulary.other).sum(axis=1) * vocabulary.log_other
    lengths = np.array([len(p) for p in passages]) // np.min_scalar_type(len(vocabulary.number) - 1).itemsize
    windows = -(-lengths // attention.SCORED) - (at > 0)
    return np.bincount(np.repeat(np.arange(len(passages)), windows), log_p, minlength=len(passages)) / np.log(10)


def score_texts(docs: DataFrame, held_out: Column, tokenizer_json: str, *, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Id, held_out, n_tokens, n_known, train_tokens, base_score and score for each document.

    Words are runs without white space with A-Z lower-cased, and the end counts as one.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over them, from their counts c in the
    documents that aren't held out; ``score`` is the model's log10 probability of the text.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    sent = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    learning = rows.where("NOT held_out")
    counts = materialize_stage(count_words(learning), f"{root}/words")
    n_docs = learning.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = total["n"] + n_docs, total["v"] + (n_docs > 0)

    often = n / FREQUENT
    frequent = counts.where(F.col("n") >= often).toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    table = spark.sparkContext.broadcast((hashes[order], np.log10(frequent["n"].to_numpy()[order] + 1.0)))
    added = (T.StructType().add("n_tokens", "long").add("often_known", "long").add("often_log", "double")
             .add("rare", T.ArrayType(T.LongType())).add("passages", T.ArrayType(T.BinaryType())))
    texts = annotate(rows, "text", added, lambda: _reader(sent.value, *table.value), [id_col, "held_out"], chunk=ENCODED_BYTES)
    texts = materialize_stage(texts.withColumn("row", F.monotonically_increasing_id()), f"{root}/texts")

    passages = texts.where("NOT held_out").select("row", F.posexplode("passages").alias("at", "ids"))
    vocabulary, model = fit(passages.select("at", "ids", ((F.col("row") + F.col("at")) % ROUNDS).alias("turn")), definition)
    fitted = spark.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ids, of = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            at = np.arange(len(of)) - np.searchsorted(of, of)
            log_p = np.concatenate([np.zeros(0), *[
                score_passages(*fitted.value, ids.slice(i, SCORED_PASSAGES).to_pylist(), at[i:i + SCORED_PASSAGES])
                for i in range(0, len(ids), SCORED_PASSAGES)]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(of, log_p, minlength=len(lists)))],
                                             names=["row", "score"])

    scores = texts.select("row", "passages").mapInArrow(score, "row long, score double")
    scored = texts.drop("passages").join(materialize_stage(scores, f"{root}/scores"), "row")

    rare = (texts.select("row", F.explode("rare").alias("hash")).join(counts.where(F.col("n") < often), "hash")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    logs = F.col("often_log") + F.coalesce("rare_log", F.lit(0.0)) + float(np.log10(n_docs + 1))
    known = F.col("often_known") + F.coalesce("rare_known", F.lit(0)) + int(n_docs > 0)
    return scored.join(rare, "row", "left").select(
        id_col, "held_out", "n_tokens", known.alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"), "score")
