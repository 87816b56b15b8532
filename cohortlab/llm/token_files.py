"""Token-id files: whole texts as lists of ids in Parquet, in the order of their documents.

Each row holds a document's id, its number of ids, the file it belongs to, its position there
and the list itself. The lists are dictionary encoded, which packs ids of a vocabulary of
50,000 into 16 bits or fewer; the counts are delta encoded where a dictionary doesn't pay. Row
groups are small and pages hold few documents, and their indexes let a reader fetch some
documents' ids, or only the counts, without reading the rest. Data loaders add up the counts
to address any id by its position in the whole corpus.

Null texts count as empty. Documents with equal ids stand next to each other; those without an
id come first. An empty table gives a file without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.tokens import word_encoder

END_ID = 1
#: Rows of a page, and bytes of a row group before compression.
PAGE_ROWS, GROUP_BYTES = 500, 32 << 20
#: Bytes of text encoded at once; more find more words repeated and take more memory.
ENCODED_BYTES = 8 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, *, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending id order.

    The texts are dealt out by ranges of ids before they are encoded, so each is encoded once.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    key = docs.select(id_col).schema[0]
    schema = T.StructType([T.StructField(key.name, key.dataType)]).add("file", "integer").add(
        "position", "long").add("n_tokens", "integer").add("ids", T.ArrayType(T.IntegerType(), False))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position, file = word_encoder(definition.value), 0, TaskContext.get().partitionId()
        for batch in batches:
            rows = max(1, batch.num_rows * ENCODED_BYTES // max(1, batch.nbytes))
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                ids, counts = encoder.encode(part.column(1).to_pylist())
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                ends = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                counts = np.diff(ends)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(np.full(len(counts), file, dtype=np.int32)), pa.array(position + ends[:-1]),
                    pa.array(counts.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))], names=schema.fieldNames())
                position += int(ends[-1])

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (ordered.mapInArrow(encode, schema).write
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", GROUP_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("compression", "zstd").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's number of ids and ``start``, the number of ids of all documents before it.

    Reads no ids. Only one sum per file passes through the driver.
    """
    rows = spark.read.parquet(path)
    sums = sorted(rows.groupBy("file").agg(F.sum("n_tokens")).collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sums], dtype=np.int64)]).tolist()
    files = spark.createDataFrame([(f, b) for (f, _), b in zip(sums, before, strict=False)], "file int, before long")
    return (rows.join(F.broadcast(files), "file")
            .withColumn("start", F.col("before") + F.col("position")).drop("file", "position", "before"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]
    schema = T.StructType([*[tokens.schema[c] for c in kept], T.StructField("ids_crc32", T.LongType())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=schema.fieldNames())

    return tokens.select(*kept, "ids").mapInArrow(check, schema)
