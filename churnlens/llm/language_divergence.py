"""Quality rules by distribution: how far a text's characters and common words are from its language.

Everything runs as built-in Spark expressions.  A text is compared with the average of all long
enough texts of its language by Jensen-Shannon divergence, which is 0 for equal distributions and
1 for disjoint ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.batches import quoted
from churnlens.session import run_folder

# The most frequent function words of each known language, lower-case.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he are this",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au ne pas",
}
# Texts with fewer words are too short to compare: they are judged by the plain rules alone.
FEWEST_WORDS = 50
# The largest divergence that a normal text may have from its language.
MOST_CHARACTER_DIVERGENCE = 0.05
MOST_WORD_DIVERGENCE = 0.1

_BLANKS = " \t\n\u000b\f\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = ".,;:!?'\"()-"


def _without(text: str, characters: str) -> Column:
    return F.length(F.col(text)) - F.length(F.translate(F.col(text), characters, ""))


def text_measures(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts of each text; ``document`` holds the columns ``keep`` (all by default).

    Words are runs of anything but white space.  A null text counts as an empty one.
    n_repeat_words counts the words in three-word windows that stand in the text more than once.
    """
    keep = docs.columns if keep is None else keep
    language = (F.lower("lang") if "lang" in docs.columns else F.lit(None)).alias("lang")
    common = F.create_map(*(x for lang, words in COMMON_WORDS.items()
                            for x in (F.lit(lang), F.array(*map(F.lit, words.split())))))
    base = docs.select(F.struct(*(F.col(quoted(c)) for c in keep)).alias("document"), language,
                       F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    counted = base.select(
        "document", "lang",
        F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.trim(F.translate(x, _BLANKS, "")) != "")
        .alias("lines"),
        F.length("text").alias("n_chars"), _without("text", _BLANKS).alias("n_blanks"),
        _without("text", _SYMBOLS).alias("n_symbols"), _without("text", _MARKS).alias("n_marks"),
        _without("text", "0123456789").alias("n_digits"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"))
    windows = counted.withColumn("windows", F.expr(
        "slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))), "
        "1, greatest(size(words) - 2, 0))"))
    ordered = windows.withColumn("ordered", F.expr(
        "if(size(array_distinct(windows)) = size(windows), null, "
        "sort_array(transform(windows, (h, i) -> struct(h, i))))"))
    known = ordered.withColumn("common", common[F.col("lang")]).withColumn(
        "found", F.expr("filter(transform(words, w -> lower(trim(TRAILING '.,' FROM w))), "
                        "w -> array_contains(common, w))"))
    return known.select(
        "document", "lang", F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("n_blanks")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(
            "size(array_distinct(flatten(transform(filter(ordered, (x, k) -> "
            "x.h <=> get(ordered, k - 1).h or x.h <=> get(ordered, k + 1).h), "
            "x -> array(x.i, x.i + 1, x.i + 2)))))"), F.lit(0)).cast("long")
        .alias("n_repeat_words"),
        F.array("n_blanks", "n_symbols", "n_marks", "n_digits", "n_capitals",
                F.col("n_chars") - F.col("n_blanks") - F.col("n_symbols") - F.col("n_marks")
                - F.col("n_digits") - F.col("n_capitals")).alias("characters"),
        F.expr("concat(transform(common, c -> size(filter(found, w -> w = c))), "
               "array(size(words) - size(found)))").alias("common_words"))


def shares(counts: str) -> Column:
    """Counts as shares of their sum; nulls if it is 0."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.try_divide(x.cast("double"), total))


def divergence(p: str, q: str) -> Column:
    """Jensen-Shannon divergence, in bits, of two arrays of shares; null if either is."""
    def towards_middle(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: (towards_middle(x, y) + towards_middle(y, x)) / 2)
    return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)


def judge_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts, divergences and verdict of each text.

    ``base_failed``: under FEWEST_WORDS words, or more than half of them in repeated windows.
    ``kept``: not failed, and neither divergence over its limit.  A language without a word list is
    compared by characters alone, with all other such languages.  The counts are written
    once, so that texts are read a single time; the averages are one row for each known language.
    """
    spark = docs.sparkSession
    path = f"{run_folder(spark, 'text-measures')}/measures"
    text_measures(docs, text, keep).write.parquet(path)
    measures = (spark.read.parquet(path)
                .withColumn("language", F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang"))
                            .otherwise("other"))
                .withColumn("character_shares", shares("characters"))
                .withColumn("word_shares", shares("common_words")))
    sizes = {"character_shares": 6, "word_shares": 21}
    usual = (measures.where(F.col("n_words") >= FEWEST_WORDS).groupBy("language")
             .agg(*(F.array(*(F.avg(F.get(c, F.lit(i))) for i in range(n))).alias(f"usual_{c}")
                    for c, n in sizes.items())))
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = ((F.coalesce("character_divergence", F.lit(0.0)) <= MOST_CHARACTER_DIVERGENCE)
            & (F.coalesce("word_divergence", F.lit(0.0)) <= MOST_WORD_DIVERGENCE))
    return (measures.join(F.broadcast(usual), "language", "left")
            .withColumn("character_divergence",
                        divergence("character_shares", "usual_character_shares"))
            .withColumn("word_divergence", divergence("word_shares", "usual_word_shares"))
            .select("document", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"), (~failed & near).alias("kept"),
                    "character_divergence", "word_divergence"))


def run_text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like text of their language, with the counts behind the verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    return judge_texts(docs, keep=["doc_id"]).select("document.doc_id", "*").drop("document")
