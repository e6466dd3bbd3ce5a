"""Replace personal data in texts by made-up values of the same kind, the same for each mention.

Everything runs as built-in Spark expressions.  A surrogate comes from a keyed hash of the value, so
one person, number or address gets one surrogate in all documents, and nobody without the key can
trace it back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import quoted
from churnlens.session import run_folder

# Forms of address.  Those of the first two lists tell the gender of the name that follows.
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"]
MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"]
OTHER_TITLES = ["Dr", "Prof", "Professor"]
# Common given names that are hardly ever anything else.  A capitalised word after one is a surname.
FEMALE_NAMES = """
    Alice Amanda Andrea Angela Anna Anne Barbara Birgit Brigitte Camille Carmen Catherine Christine
    Clara Claudia Deborah Elena Elisabeth Elizabeth Emily Emma Françoise Hannah Heike Helen Ida
    Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María
    Marie Martina Mary Michelle Monika Nancy Nathalie Nicole Nora Olivia Patricia Paula Petra Rachel
    Rebecca Rosa Sabine Sandra Sarah Sofia Sophie Stephanie Susan Susanne Ursula""".split()
MALE_NAMES = """
    Adam Alejandro Andreas Andrew Anthony Antonio Benjamin Carlos Charles Christopher Daniel David
    Diego Edward Felix Fernando François George Hans Henri Hugo Jacques James Javier Jean John Jonas
    José Joseph Juan Jürgen Kevin Klaus Leon Luis Manuel Markus Matthew Michael Miguel Nicolas Oscar
    Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Simon Stefan Steven Thomas Timothy
    Tomas Uwe Werner William Wolfgang""".split()
CYRILLIC_FEMALE_NAMES = "Анна Вера Елена Ирина Мария Ольга Софья Юлия".split()
CYRILLIC_MALE_NAMES = "Антон Борис Виктор Глеб Иван Лев Олег Павел".split()
SYLLABLES = "ba co da fe gi ha jo ka le mi no pa re si to vu".split()
CYRILLIC_SYLLABLES = "ба ве го да жи ка ле ми но па ре си то фу ха чу".split()

EMAIL = r"[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
PHONE = (r"(?:\+[0-9]{1,3}[ -]?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"
         r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}"
         r"|(?<![0-9A-Za-z.-])(?:1[.-])?[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])")
SOCIAL_SECURITY = r"(?<![0-9A-Za-z.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])"
# Sixteen digits in any case; other lengths only as card networks number them, which leaves out times
# in milliseconds.
CARD = (r"(?<![0-9A-Za-z])(?:(?:[0-9]{4}[ -]?){3}[0-9]{4}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}"
        r"|[2-6][0-9]{3}[ -]?(?:[0-9]{4}[ -]?){2}[0-9]{1,7})(?![0-9A-Za-z])")
PERSONAL = "|".join([EMAIL, ADDRESS, SOCIAL_SECURITY, PHONE, CARD])

_WORD = r"\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}+)*"
_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES + OTHER_TITLES)
_GIVEN = "|".join(FEMALE_NAMES + MALE_NAMES + CYRILLIC_FEMALE_NAMES + CYRILLIC_MALE_NAMES)
# A title with one or two names, or a known given name with a surname.  Initials may stand between.
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{_TITLES})\.? (?:\p{{Lu}}\. )*{_WORD}(?: \p{{Lu}}\.)*(?: {_WORD})?"
        rf"|(?:{_GIVEN})(?: \p{{Lu}}\.)* {_WORD})(?!\p{{L}})")


def people(text: Column) -> Column:
    """The names of the people in a text: array of (word, kind), kind being female, male or surname.

    The gender of a given name is that of the title before it, else its own.
    """
    def words(mention: Column) -> Column:
        parts = F.filter(F.split(mention, r"\.? "), lambda w: F.length(w) > 0)
        title = F.element_at(parts, 1)
        titled = title.isin(*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES)
        names = F.when(titled, F.slice(parts, 2, F.size(parts))).otherwise(parts)
        given, surname = F.element_at(names, 1), F.element_at(names, -1)
        female = title.isin(*FEMALE_TITLES) | (
            ~title.isin(*MALE_TITLES) & given.isin(*FEMALE_NAMES, *CYRILLIC_FEMALE_NAMES))
        last = F.struct(surname.alias("word"), F.lit("surname").alias("kind"))
        first = F.struct(given.alias("word"),
                         F.when(female, "female").otherwise("male").alias("kind"))
        return F.when(F.size(names) > 1, F.array(first, last)).otherwise(F.array(last))

    # A single letter is an initial, not a name to look for.
    return F.filter(F.array_distinct(F.flatten(F.transform(
        F.regexp_extract_all(text, F.lit(NAME), F.lit(0)), words))), lambda p: F.length(p["word"]) > 1)


def _entity(mention: Column, known: Column) -> Column:
    """What a mention stands for: the same for all ways to write one address or number."""
    name = F.element_at(F.filter(known, lambda p: p["word"] == mention), 1)
    kind = (F.when(mention.contains("@"), "email").when(mention.rlike(f"^(?:{ADDRESS})$"), "address")
            .when(mention.rlike(r"^\P{L}+$"), "number").otherwise(name["kind"]))
    value = (F.when(kind == "email", F.lower(mention))
             .when(kind == "number", F.regexp_replace(mention, "[^0-9]", "")).otherwise(mention))
    return F.struct(mention.alias("mention"), kind.alias("kind"), value.alias("value"))


def _number(seed: Column, start: Column | int, length: int) -> Column:
    """A whole number from hex digits of a hash."""
    return F.conv(F.substring(seed, F.lit(start) if isinstance(start, int) else start, F.lit(length)),
                  16, 10).cast("int")


def _pick(values: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), number % len(values) + 1)


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The surrogate of one value.

    Internet addresses stay in the private range 10.*, and numbers keep their length and first digit.
    Names keep script and gender.  Each further attempt adds a syllable to a surname and a part to a
    given name (Anna, Anna-Clara), so there are always enough of them.
    """
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 256)
    address = F.concat_ws(".", F.lit("10"), *(_number(seed, i, 6) % 256 for i in (1, 9, 17)))
    email = F.concat(_pick(SYLLABLES, _number(seed, 20, 4)), _pick(SYLLABLES, _number(seed, 24, 4)),
                     F.lit("."), F.substring(seed, 1, 12), F.lit("@example.org"))
    digits = F.concat(F.substring(value, 1, 1), F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(value) - 1, F.lit(1))),
        lambda i: (_number(seed, i * 3 - 2, 3) % 10).cast("string")), ""))

    def built(pieces: list[str], count: Column, separator: str) -> Column:
        # A hash of its own for each piece, so that longer names don't repeat themselves.
        return F.array_join(F.transform(F.sequence(F.lit(1), count), lambda i: _pick(
            pieces, _number(F.sha2(F.concat(seed, i.cast("string")), 256), 1, 6))), separator)

    cyrillic = value.rlike(r"\p{IsCyrillic}")
    surname = F.initcap(F.when(cyrillic, built(CYRILLIC_SYLLABLES, attempt + 5, ""))
                        .otherwise(built(SYLLABLES, attempt + 5, "")))
    female = F.when(cyrillic, built(CYRILLIC_FEMALE_NAMES, attempt + 1, "-")).otherwise(
        built(FEMALE_NAMES, attempt + 1, "-"))
    male = F.when(cyrillic, built(CYRILLIC_MALE_NAMES, attempt + 1, "-")).otherwise(
        built(MALE_NAMES, attempt + 1, "-"))
    return (F.when(kind == "email", email).when(kind == "address", address)
            .when(kind == "number", digits).when(kind == "surname", surname)
            .when(kind == "female", female).otherwise(male))


def assign_surrogates(values: DataFrame, key: str, folder: str) -> DataFrame:
    """One surrogate for each distinct (kind, value), no two of a kind alike.

    None equals its own value, nor any real value of its kind, given names excepted: those are few,
    and all of them are replaced.  Values that share a surrogate, all but the smallest, try again
    until none do.
    """
    spark = values.sparkSession
    values.select("kind", "value", F.lit(0).alias("attempt")).write.parquet(f"{folder}/values-0")
    turn = 0
    while True:
        table = spark.read.parquet(f"{folder}/values-{turn}")
        table.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))
                         ).write.parquet(f"{folder}/surrogates-{turn}")
        named = spark.read.parquet(f"{folder}/surrogates-{turn}")
        # A real value holds its own place, so that no surrogate may equal it.
        taken = named.where(~F.col("kind").isin("female", "male") | (F.col("surrogate") == F.col("value")))
        claims = named.select("kind", "surrogate", "value", F.lit(1).alias("rank")).union(
            taken.select("kind", "value", "value", F.lit(0)))
        owners = (claims.groupBy("kind", "surrogate")
                  .agg(F.min(F.struct("rank", "value")).alias("owner"), F.count("*").alias("n"))
                  .where("n > 1"))
        (named.join(owners, ["kind", "surrogate"])
         .where((F.col("owner.rank") == 0) | (F.col("owner.value") != F.col("value")))
         .select("kind", "value").write.parquet(f"{folder}/again-{turn}"))
        again = spark.read.parquet(f"{folder}/again-{turn}").withColumn("more", F.lit(1))
        if again.isEmpty():
            return named.select("kind", "value", "surrogate")
        turn += 1
        (table.join(again, ["kind", "value"], "left")
         .select("kind", "value", (F.col("attempt") + F.coalesce("more", F.lit(0))).alias("attempt"))
         .write.parquet(f"{folder}/values-{turn}"))


def _in_form(mention: Column, digits: Column) -> Column:
    """The digits in the places of the mention's own."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(mention, ""), start, lambda a, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(a["text"], F.substring(digits, a["next"], F.lit(1)))
                                     .alias("text"), (a["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(a["text"], c).alias("text"), a["next"].alias("next"))))["text"]


def replace_personal_data(docs: DataFrame, key: str, text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """Texts with surrogates for all personal data.

    These are e-mail and internet addresses, phone, social security and card numbers, and people's
    names.  A name is found after a title or as a known given name with a surname; each of its words
    is then replaced wherever the text has it capitalised, so later mentions still fit.  Titles and
    initials stay.  Returns ``document`` (the columns ``keep``), ``clean``, and ``n_replaced``.  A
    null text stays null, an empty one empty.  Only texts with finds are shuffled.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "surrogates")
    keep = docs.columns if keep is None else keep
    # Longer names first, so that Smith-Jones isn't taken for Smith.
    words = F.array_join(F.transform(F.array_sort(F.transform(
        "people", lambda p: F.struct((-F.length(p["word"])).alias("n"), p["word"].alias("word")))),
        lambda p: p["word"]), "|")
    (docs.select(F.monotonically_increasing_id().alias("row"),
                 F.struct(*(F.col(quoted(c)) for c in keep)).alias("document"),
                 F.col(quoted(text)).alias("text"), people(F.col(quoted(text))).alias("people"))
     .withColumn("pattern", F.when(F.size("people") > 0, F.concat(
         F.lit(PERSONAL + r"|(?<!\p{L})(?=\p{Lu})(?:"), words, F.lit(r")(?!\p{L})")))
         .otherwise(PERSONAL))
     .withColumn("found", F.transform(F.regexp_extract_all("text", F.col("pattern"), F.lit(0)),
                                      lambda m: _entity(m, F.col("people"))))
     .drop("people").write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    places = texts.select("row", F.posexplode("found").alias("place", "found")).select(
        "row", "place", "found.*")
    known = assign_surrogates(places.select("kind", "value").distinct(), key, folder)
    shown = F.when(F.col("kind") == "number", _in_form(F.col("mention"), F.col("surrogate"))).otherwise(
        F.col("surrogate"))
    new = (places.join(known, ["kind", "value"]).select("row", "place", shown.alias("surrogate"))
           .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new")))
    # The text between the finds, each followed by the surrogate of the find after it.
    between = F.split("text", F.col("pattern"), -1)
    clean = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get("new", i)["surrogate"], F.lit("")))), "")
    some = F.size("found") > 0
    return (texts.where(some).join(new, "row")
            .select("document", clean.alias("clean"), F.size("found").alias("n_replaced"))
            .union(texts.where(~some | F.col("found").isNull())
                   .select("document", "text", F.lit(0))))


def run_private_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates in the place of personal data.

    The session setting ``churnlens.surrogates.key`` holds the key; give the same one to get the same
    surrogates again.  Without it, each run draws a key of its own and forgets it.
    """
    key = spark.conf.get("churnlens.surrogates.key", None) or secrets.token_hex(16)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, key, keep=["doc_id"]).select(
        "document.doc_id", F.col("clean").alias("text"), "n_replaced")
