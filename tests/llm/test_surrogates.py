import re

from pyspark.sql import functions as F

from cohortlab.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.samples import ODD, documents

#: People and numbers made up for the test.
PRIVATE = [
    (40, "Write to Ann.Lee7@mail.example.org or ANN.LEE7@mail.example.org, call +1 (749) 555-9729.", "a", 1),
    (41, "call +1-749-555-9729 or 4012888888881881 from 10.20.130.7 and 10.20.130.8.", "a", 1),
    (42, "Mrs. Anna Smith met Mr. Smith. Then Smith left; Smithson stayed. Г-жа is unknown, г-жа Анна Иванова isn't.", "b", 1),
    (43, "version 2.0.1, year 2024-10-12, 12 apples, 3.14159, page 1234", "b", 1),
    (44, "IBAN DE89 3704 0044 0532 0130 00 and 078-05-1120", "b", 1),
]


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def test_surrogates_keep_format_and_identity(spark):
    docs = documents(spark, ODD + PRIVATE)
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    assert all(got[r[0]].text == r[1] and got[r[0]].n_replaced == 0 for r in [*ODD, PRIVATE[3]])
    for doc_id, before, *_ in PRIVATE:
        def shape(t):
            return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "0", t))
        assert shape(got[doc_id].text) == shape(before)
    lower, upper = re.findall(r"\S+@\S+[^\s.,]", got[40].text)
    assert lower.lower() == upper.lower() and upper.isupper() is False and lower != "Ann.Lee7@mail.example.org"
    phones = [re.sub(r"\D", "", re.search(r"\+1[\d ()-]+\d", got[i].text)[0]) for i in (40, 41)]
    assert phones[0] == phones[1] != "17495559729"
    card = re.search(r"\d{16}", got[41].text)[0]
    assert card[0] == "4" and card != "4012888888881881" and luhn(card) % 10 == 0
    assert len(set(re.findall(r"\d+\.\d+\.\d+\.\d+", got[41].text)) - {"10.20.130.7", "10.20.130.8"}) == 2
    names = re.search(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)\. Then (\w+) left; Smithson stayed", got[42].text)
    assert names[1].endswith("a") and names[2] == names[3] == names[4] != "Smith"
    assert re.search("г-жа [А-Я][а-я]+на [А-Я][а-я]+", got[42].text) and "Иванова" not in got[42].text


def test_ordinary_numbers_stay_and_phones_and_names_go(spark):
    """Texts made up for the test."""
    plain = ["The city has 20 000 000 people", "part 1234-567-8901 costs 10 500 300 won", "Call 12 people, +5 10 15 and 100 200 300 400"]
    private = {
        "Call 5551234567 or +33 6 12 34 56 78": "5551234567|6 12 34|56 78", "Tél 06 12 34 56 78, or (749) 555-9729.": "12 34|9729",
        "Dr. Anna Smith and Prof. Jones, Anna Smith": "Anna|Smith|Jones", "Mr. O'Brien's and Mr. McDonald": "Brien|Donald",
        "Mrs. Anna-Maria Smith, or Anna-Maria": "Anna|Maria|Smith", "I met John Miller. Miller left.": "John|Miller"}
    docs = documents(spark, [(i, t, "a", 1) for i, t in enumerate([*plain, *private])])
    got = [r.text for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert got[:3] == plain
    for (before, gone), after in zip(private.items(), got[3:], strict=True):
        assert not re.search(gone, after), (before, after)
        assert re.sub(r"\d", "0", re.sub(r"[^\W\d_]+", "a", after)) == re.sub(r"\d", "0", re.sub(r"[^\W\d_]+", "a", before))


def test_surrogates_follow_from_the_key(spark):
    docs = documents(spark, PRIVATE)
    one, two, other = (sorted(r.text for r in replace_personal_data(docs, k).collect()) for k in ("key", "key", "other"))
    assert one == two != other


def test_crowded_formats_stay_distinct(spark):
    """More than half of all values of a format occur, so that first draws collide."""
    entities = spark.range(60).select(F.lit("social").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("entity"))
    got = assign_surrogates(entities, "key").collect()
    assert len({r.surrogate for r in got}) == 60
    assert not {r.surrogate for r in got} & {r.entity for r in got}


def test_a_table_loses_its_private_strings_only(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, replace_personal_data(docs, "key")))
    private = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b")
    found = {m for t in before.values() for m in private.findall(t or "")}
    left = {m for t in after.values() for m in private.findall(t or "")}
    assert found and not found & left
    assert all(private.sub("", before[i] or "") == private.sub("", after[i] or "") for i in before)


def test_an_empty_table(spark):
    assert replace_personal_data(documents(spark, []), "key").count() == 0
