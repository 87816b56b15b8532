"""Replace personal data by surrogates that keep type, format, script and gender.

E-mail and IP addresses, phone, card, account and social security numbers, and names after a
title or a frequent given name are detected. Digits are a phone number if their grouping or the word before them says so. A surrogate follows from a secret key and the entity alone, so an entity
has the same one wherever it occurs and however it is written. Digits become digits and
letters letters, separators stay, card numbers stay valid, and names keep their script and the
gender that their title shows. Surrogates of all distinct entities are checked against each
other and against the entities themselves; whichever collide are drawn again until none does.

Everything runs as DataFrame expressions. Null texts stay null, texts without entities are
returned as they are, and equal texts get equal results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.session import new_run_dir
from cohortlab.sources.stage import materialize_stage

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Words that make the digits behind them a phone number, in whatever groups these are written.
_PHONE_WORDS = "(?i:call|phone|tel|telephone|mobile|cell|fax|whatsapp|dial|telefon|téléphone|teléfono|телефон)"
#: Kind -> pattern, in order of precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
    "card": r"(?<![\w.+-])\d{4}(?:[\x20-]?\d){9,15}(?!\w)",
    "ip": rf"(?<![\w.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": "|".join((
        r"(?<![\w+])\+(?=(?:[\x20.()-]{0,2}\d){8,15}(?!\d))\d{1,3}(?:[\x20.-]?\(\d{1,4}\))?(?:[\x20.-]?\d{1,14})+(?!\w)",
        r"(?<![\w+.,-])(?<!\d\x20)(?:1[\x20.-])?(?:\(\d{3}\)\x20?\d{3}[\x20.-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.|\d{3}\x20\d{3}\x20)\d{4}(?![\w-])",
        r"(?<![\w+.,-])(?<!\d\x20)0\d(?:[\x20.-]\d\d){4}(?![\w-]|\x20\d)",
        rf"(?<=(?<!\p{{L}}){_PHONE_WORDS}[.:]?\x20)(?=(?:[\x20.()-]{{0,2}}\d){{7,12}}(?!\d))\(?\d{{2,12}}\)?(?:[\x20.-]?\d{{2,5}}){{0,4}}(?!\w)")),
}
ANY = "|".join(PATTERNS.values())
_WOMAN, _MAN = r"Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|г-жа|госпожа", r"Mr|Herr|Monsieur|Sr|Señor|г-н|господин"
_EITHER = "Dr|Prof|Professor|Doctor|Docteur|Doctora|д-р|профессор"
#: Frequent given names, which tell a name without a title if another capitalised word follows.
WOMEN = """Alice Amanda Amy Andrea Angela Anna Anne Barbara Brenda Carol Caroline Catherine Christine Claire Cynthia Deborah Debra
Diana Donna Dorothy Elizabeth Emily Emma Eva Frances Hannah Heather Helen Jane Janet Jennifer Jessica Julia Julie Karen Katherine
Kathleen Kimberly Laura Linda Lisa Lucia Maria Marie Margaret Martha Mary Melissa Michelle Nancy Nicole Olivia Pamela Patricia
Rachel Rebecca Ruth Samantha Sandra Sarah Sharon Sofia Sophie Stephanie Susan Teresa Анна Елена Ирина Мария Наталья Ольга Светлана
Татьяна""".split()
MEN = """Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Dennis Donald Edward Eric Francisco
George Gregory Hans Henry Jacob James Jason Jean Jeffrey Jerry John Jonathan Jorge Jose Joseph Joshua Juan Justin Kenneth Kevin
Klaus Larry Luis Manuel Matthew Michael Miguel Nicholas Patrick Paul Pedro Peter Philippe Pierre Raymond Richard Robert Ronald
Samuel Scott Stephen Steven Thomas Timothy William Wolfgang Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай
Сергей""".split()
_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:\p{Lu}\p{Ll}+)?(?:-\p{Lu}\p{Ll}+)*+"
#: A title with one or two names, or a given name with another.
NAME = (rf"(?<!\p{{L}})(?:({_WOMAN}|{_MAN}|{_EITHER})\.?\x20|(?=\p{{Lu}})(?=(?:{'|'.join(WOMEN + MEN)})(?:-\p{{L}}+)?\x20{_WORD}(?!\p{{L}})))"
        rf"({_WORD})(?:\x20({_WORD}))?(?!\p{{L}})")
#: Syllables that names are made of, for Latin and Cyrillic script.
_LATIN = "ba be bo da de do fa fe ga go ka ke la le lo ma me mi na ne ni ra re ri sa se ta te ti va ve vi".split()
_CYRILLIC = "ба бе бо да де до фа фе га го ка ке ла ле ло ма ме ми на не ни ра ре ри са се та те ти ва ве ви".split()
_LONGER_AFTER = 8


def _draw(key: str, i: Column, below: int) -> Column:
    """A number under ``below`` that the key, the entity, the attempt and ``i`` determine."""
    text = F.concat_ws("|", F.lit(key), "kind", "entity", F.col("attempt").cast("string"), i.cast("string"), F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long") % below


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _luhn(digits: Column) -> Column:
    """Luhn sum of the digits before the check digit, as the check digit that completes it."""
    values = F.transform(F.reverse(_characters(digits)), lambda c, i: F.when(
        i % 2 == 0, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")).cast("int"))
    return ((10 - F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10) % 10).cast("string")


def _surrogate(key: str) -> Column:
    """Surrogate of ``entity`` by ``kind`` and ``attempt``; late attempts are longer, so one is free."""
    entity, extra = F.col("entity"), F.greatest(F.lit(0), F.col("attempt") - _LONGER_AFTER)
    tail = F.when(F.col("kind") == "email", F.regexp_extract("entity", r"\.[^.]*$", 0)).otherwise("")
    head = F.concat(F.substring(entity, F.lit(1), F.length(entity) - F.length(tail)), F.repeat(F.lit("0"), extra))
    fixed = F.when(F.col("kind").isin("card", "phone"), 1).when(F.col("kind") == "account", 2).otherwise(0)
    mapped = F.array_join(F.transform(_characters(head), lambda c, i: F.when(i < fixed, c)
                                      .when(c.rlike(r"\d"), _draw(key, i, 10).cast("string"))
                                      .when(c.rlike(r"\p{Lu}"), F.char(_draw(key, i, 26) + 65))
                                      .when(c.rlike(r"\p{L}"), F.char(_draw(key, i, 26) + 97)).otherwise(c)), "")
    body = F.substring(mapped, F.lit(1), F.length(mapped) - 1)
    valid = _luhn(F.substring(entity, F.lit(1), F.length(entity) - 1)) == F.substring(entity, -1, 1)
    octets = F.transform(F.split("entity", r"\."), lambda o, i: F.when(
        (F.length(o) == 3) | (extra > 0), 100 + _draw(key, i, 156)).when(F.length(o) == 2, 10 + _draw(key, i, 90))
        .otherwise(_draw(key, i, 10)).cast("string"))

    def name(syllables: list[str], woman: str, man: str, given: str, family: str) -> Column:
        end = F.when(F.col("kind") == "woman", woman).when(F.col("kind") == "man", man).when(F.col("kind") == "given", given).otherwise(family)

        def word(number: Column) -> Column:
            parts = F.transform(F.sequence(F.lit(1), F.col("attempt") + 3), lambda i: F.element_at(
                F.array(*[F.lit(s) for s in syllables]), (_draw(key, i + 1000 * number, len(syllables)) + 1).cast("int")))
            return F.initcap(F.concat(F.array_join(parts, ""), end))

        # Compound names stay compound.
        return F.concat(F.regexp_extract("entity", "^.['’]", 0), F.array_join(F.transform(F.split("entity", "-"), lambda _, i: word(i)), "-"))

    named = F.when(entity.rlike(r"\p{IsCyrillic}"), name(_CYRILLIC, "на", "н", "ни", "нко")).otherwise(name(_LATIN, "na", "n", "ni", "ns"))
    return (F.when(F.col("kind").isin("woman", "man", "given", "family"), named)
            .when(F.col("kind") == "ip", F.array_join(octets, "."))
            .when((F.col("kind") == "card") & valid, F.concat(body, _luhn(body)))
            .otherwise(F.concat(mapped, tail)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Distinct surrogates for ``entities(kind, entity)``, distinct rows; none is itself an entity."""
    root, step = new_run_dir(entities.sparkSession, "surrogates"), 0
    drawn = materialize_stage(entities.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)), f"{root}/0")
    while True:
        first = (drawn.groupBy("kind", "surrogate").agg(F.min("entity").alias("first"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
        known = drawn.select(F.col("entity").alias("surrogate"), F.lit(True).alias("known")).distinct()
        checked = drawn.join(first, ["kind", "surrogate"], "left").join(known, "surrogate", "left")
        again = F.col("known").isNotNull() | (F.col("first").isNotNull() & (F.col("entity") != F.col("first")))
        if checked.where(again).isEmpty():
            return drawn.select("kind", "entity", "surrogate")
        step += 1
        following = checked.select("kind", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"))
        drawn = materialize_stage(following.withColumn("surrogate", _surrogate(key)), f"{root}/{step}")


def _written_like(mention: Column, surrogate: Column) -> Column:
    """The surrogate's letters and digits, in the separators and capitals of the mention."""
    start = F.struct(F.lit("").alias("out"), F.regexp_replace(surrogate, r"[^\p{L}\p{N}]", "").alias("rest"))

    def step(acc: Column, c: Column) -> Column:
        fits, put = c.rlike(r"[\p{L}\p{N}]"), F.substring(acc["rest"], 1, 1)
        put = F.when(fits, F.when(c.rlike(r"\p{Lu}"), F.upper(put)).otherwise(put)).otherwise(c)
        rest = F.when(fits, F.substring(acc["rest"], 2, 1 << 30)).otherwise(acc["rest"])
        return F.struct(F.concat(acc["out"], put).alias("out"), rest.alias("rest"))

    return F.aggregate(_characters(mention), start, step, lambda acc: F.concat(acc["out"], acc["rest"]))


def _mentions(texts: DataFrame) -> DataFrame:
    """Address, position (null for names), mention, kind and entity of all that ``texts(address, text)`` mention."""
    kind = reduce(lambda rest, k: F.when(F.col("mention").rlike(f"^(?:{PATTERNS[k]})$"), k).otherwise(rest),
                  reversed(PATTERNS), F.lit("phone"))
    plain = (texts.select("address", F.posexplode(F.regexp_extract_all("text", F.lit(ANY), 0)).alias("at", "mention"))
             .withColumn("kind", kind)
             .withColumn("entity", F.when(F.col("kind") == "email", F.lower("mention")).when(F.col("kind") == "ip", F.col("mention"))
                         .otherwise(F.regexp_replace("mention", r"[^A-Za-z0-9]", ""))))
    titled = texts.select("address", F.explode(F.regexp_extract_all("text", F.lit(NAME), 0)).alias("found"))
    one, two = F.regexp_extract("found", NAME, 2), F.regexp_extract("found", NAME, 3)
    title, first = F.regexp_extract("found", NAME, 1), F.split(one, "-")[0]
    given = (F.when(title.rlike(f"^(?:{_WOMAN})$"), "woman").when(title.rlike(f"^(?:{_MAN})$"), "man")
             .when(first.isin(WOMEN), "woman").when(first.isin(MEN), "man").otherwise("given"))
    words = F.when(two == "", F.array(F.struct(one.alias("w"), F.lit("family").alias("k")))).otherwise(
        F.array(F.struct(one.alias("w"), given.alias("k")), F.struct(two.alias("w"), F.lit("family").alias("k"))))
    names = (titled.select("address", F.inline(words)).distinct()
             .select("address", F.lit(None).cast("int").alias("at"), F.col("w").alias("mention"), F.col("k").alias("kind"),
                     F.col("w").alias("entity")))
    return plain.union(names)


def replace_personal_data(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with each personal detail in the text replaced, and n_replaced, the number replaced.

    A name found once is replaced wherever the text has it, with or without title. An
    empty table gives no rows. The
    key must stay secret: who has it can test guesses.
    """
    spark = docs.sparkSession
    text = F.col(text_col)
    private = F.coalesce(text.rlike(ANY) | text.rlike(NAME), F.lit(False))
    # The patterns take most of the time, so each text is searched once and the outcome written.
    searched = materialize_stage(docs.withColumn("text address", F.when(private, F.sha2(text, 256))), new_run_dir(spark, "searched-texts"))
    rest = searched.where("`text address` IS NULL").drop("text address").withColumn("n_replaced", F.lit(0).cast("long"))
    keyed = searched.where("`text address` IS NOT NULL")
    texts = keyed.select(F.col("text address").alias("address"), text.alias("text"))
    mentions = materialize_stage(_mentions(texts).distinct(), new_run_dir(spark, "mentions"))
    assigned = assign_surrogates(mentions.select("kind", "entity").distinct(), key)
    put = F.when(F.col("at").isNull() | (F.col("kind") == "ip"), F.col("surrogate")).otherwise(
        _written_like(F.col("mention"), F.col("surrogate")))
    found = mentions.join(assigned, ["kind", "entity"]).select("address", "at", "mention", put.alias("put"))
    by_text = found.groupBy(F.col("address").alias("text address")).agg(
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct("at", "put")))).alias("plain puts"),
        # Longer names first, as they can hold shorter ones.
        F.array_sort(F.collect_list(F.when(F.col("at").isNull(), F.struct(-F.length("mention"), "mention", "put")))).alias("name puts"))
    gaps = F.split(text, ANY, -1)
    joined = F.array_join(F.transform(gaps, lambda gap, i: F.concat(
        gap, F.coalesce(F.get(F.col("plain puts"), i)["put"], F.lit("")))), "")
    named = F.aggregate("name puts", joined, lambda acc, n: F.regexp_replace(
        acc, F.concat(F.lit(r"(?<!\p{L})"), n["mention"], F.lit(r"(?!\p{L})")), n["put"]))
    replaced = (keyed.join(by_text, "text address").withColumn(text_col, named)
                .withColumn("n_replaced", (F.size("plain puts") + F.size("name puts")).cast("long")))
    return rest.unionByName(replaced.select(*rest.columns))
