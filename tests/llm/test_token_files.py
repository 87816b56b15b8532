import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlab.llm.queries import token_file_index
from cohortlab.llm.token_files import read_index, write_token_files
from tests.llm.samples import ODD, documents


def want(rows, tokenizer_json):
    tokenizer, start = Tokenizer.from_file(tokenizer_json), 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_a_table_makes_the_round_trip(spark, sf01, tokenizer_json):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    assert sorted(map(tuple, token_file_index(spark, sf01).collect())) == list(want(rows, tokenizer_json))


def test_odd_documents_are_encoded_as_whole_texts(spark, tokenizer_json, tmp_path):
    extra = [(20, "it's<|endoftext|>Ä ̈b  x\r\ny z İΣ Σ", None, 1), (20, "twice", None, 1), (-1, "first 123", "z", 1)]
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, ODD + extra), path, tokenizer_json)
    tokenizer = Tokenizer.from_file(tokenizer_json)
    got = read_index(spark, path).orderBy("start").collect()
    assert sorted((r.doc_id, *r.ids) for r in got) == sorted(
        (r[0], *tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1) for r in ODD + extra)
    assert [r.doc_id for r in got] == sorted(r[0] for r in ODD + extra)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_files_have_dictionaries_and_page_indexes(spark, sf01, tokenizer_json, tmp_path):
    path = str(tmp_path / "tokens")
    write_token_files(spark.read.parquet(f"{sf01}/documents.parquet"), path, tokenizer_json)
    file = pq.ParquetFile(next((tmp_path / "tokens").glob("*.parquet")))
    columns = {file.metadata.row_group(0).column(i).path_in_schema: file.metadata.row_group(0).column(i)
               for i in range(file.metadata.num_columns)}
    ids = next(c for name, c in columns.items() if name.startswith("ids"))
    assert "RLE_DICTIONARY" in ids.encodings and ids.has_offset_index and columns["doc_id"].has_column_index
    plan = read_index(spark, path).select(F.sum("n_tokens"))._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_an_empty_table(spark, tokenizer_json, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), tokenizer_json)
    assert read_index(spark, str(tmp_path / "tokens")).count() == 0
