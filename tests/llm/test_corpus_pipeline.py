from pyspark.sql import functions as F

import corpus_pipeline
from cohortlab.session import checkpoint
from tests.llm.samples import ODD, documents


def test_every_stage_keeps_the_columns_and_decides(spark, sf01, tokenizer_json):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, docs, sf01)
        assert following.columns == docs.columns, name
        docs = checkpoint(following)
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] != sizes[4]
    assert corpus_pipeline.run(spark, sf01).count() == sizes[4]


def test_stages_accept_odd_and_empty_documents(spark, sf001, tokenizer_json):
    for rows in (ODD, []):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, documents(spark, rows), sf001).count() <= 3 * len(rows), name


def test_stages_leave_further_columns_alone(spark, sf001, tokenizer_json):
    names = ("times", "n_words", "kept", "fingerprint", "size", "others", "good")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = checkpoint(docs.select("*", *[(F.col("doc_id") * 10 + i).alias(n) for i, n in enumerate(names)]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, sf001)
        assert rows.columns == docs.columns, name
        assert all(r[n] == r.doc_id * 10 + i for r in rows.collect() for i, n in enumerate(names)), name
