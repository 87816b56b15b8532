from cohortlab.llm.quality import resample
from cohortlab.llm.queries import good_labels, read
from tests.llm.samples import ODD, documents


def test_held_out_labels_are_told_apart(spark, sf01):
    docs, labels = read(spark, sf01, "documents"), good_labels(read(spark, sf01, "labels"))
    quality = {r.doc_id: r.quality for r in read(spark, sf01, "labels").where("coalesce(toxic, 0) = 0").collect()}
    kept = {r.doc_id: r.kept for r in resample(docs, labels.where("doc_id % 2 = 0")).collect()}
    assert len(kept) == docs.count()
    held_out = [(kept[i], q) for i, q in quality.items() if i % 2]
    good, bad = [k for k, q in held_out if q == 1], [k for k, q in held_out if q == 0]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.1 * len(bad)
    toxic = [kept[r.doc_id] for r in read(spark, sf01, "labels").where("toxic = 1 AND doc_id % 2 = 1").collect()]
    assert toxic and sum(toxic) <= 0.5 * len(toxic)


def test_top_k_has_the_asked_size_and_follows_the_weights(spark):
    good = [(100 + i, f"plain words in a row number {i} here", "a", 1) for i in range(60)]
    bad = [(200 + i, f"buy!!! now!!! cheap!!! offer!!! {i}", "b", 1) for i in range(60)]
    docs = documents(spark, ODD + good + bad)
    labels = spark.createDataFrame([(r[0], r[0] < 200) for r in good[:30] + bad[:30]], "doc_id long, good boolean")
    rows = resample(docs, labels, keep=50).collect()
    assert len(rows) == len(ODD) + 120 and sum(r.kept for r in rows) == 50
    assert not any(r.kept for r in rows if r.doc_id >= 200)
    assert {r.log_weight for r in rows if r.doc_id in (3, 4, 5)} == {0.0}


def test_without_labels_everything_stays(spark):
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert all(r.kept for r in resample(documents(spark), labels).collect())
    assert resample(documents(spark, []), labels).count() == 0
