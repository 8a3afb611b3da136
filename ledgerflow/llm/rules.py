"""Quality rules over word, line and repetition counts, and divergence from the language.

All of it runs in DataFrame functions.  The last rule compares two histograms of a document,
of its character classes and of its language's commonest words beside all others, with the
average document of that language by Jensen-Shannon distance.  The commonest words are
those of letters only with the largest average share of a document.  Every language has its own,
however few its documents are.  Documents with fewer than ``LEAST_WORDS`` words are too short to
go by and pass it.

Null and empty texts have no words and fail for being short.  Rows are judged one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import table

SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
RUN = 5
FEWEST_WORDS, MOST_REPEATED, LEAST_WORDS = 10, 20, 50
# Of documents labelled good, 99.8 % lie within the limit for words, short ones nearest to it.
CLASS_LIMIT, WORD_LIMIT = 0.3, 0.25
# Character classes beside small ASCII letters and white space; all others make one more class.
CLASSES = ["[A-Z]", "[0-9]", "[.,;:!?'\"()-]"]
COMMON_WORDS = 12
# Up to so many languages are broadcast; more are joined by a shuffle.
BROADCAST_LANGUAGES = 20_000


def let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often a lambda inside refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside runs of ``RUN`` words that the text has twice or more."""
    def covered(runs: Column) -> Column:
        places = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        again = let(places, lambda s: F.array_sort(F.transform(F.filter(s, lambda x, i: F.coalesce(
            F.get(s, i - 1)["run"] == x["run"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False))),
            lambda x: x["at"])))
        return F.aggregate(again, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda sofar, at: F.struct(
            (sofar["n"] + at + RUN - F.greatest(sofar["end"], at)).alias("n"), (at + RUN).alias("end")), lambda x: x["n"])

    runs = let(words, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - RUN), lambda i: F.xxhash64(
        *(F.get(w, i + k) for k in range(RUN)))))
    return F.when(F.size(words) <= RUN, 0).otherwise(
        let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))


def common_words(docs: DataFrame) -> DataFrame:
    """``lang`` and its commonest words, ``common_words``, for every language."""
    share = F.floor(F.lit(10 ** 9) / F.size("words")).alias("share")
    counts = (docs.where(F.col("lang").isNotNull() & (F.size("words") >= LEAST_WORDS))
              .select("lang", share, F.explode("words").alias("word")).groupBy("lang", "word").agg(F.sum("share").alias("share"))
              .where(F.col("word").rlike(r"^\p{L}+$")))
    # Spark keeps the first rows of each language before it shuffles them.
    best = Window.partitionBy("lang").orderBy(F.desc("share"), "word")
    return counts.withColumn("place", F.row_number().over(best)).where(F.col("place") <= COMMON_WORDS).groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common_words"))


def with_language(docs: DataFrame, languages: DataFrame) -> DataFrame:
    """``docs`` with the columns of their language, null where it has none."""
    languages = languages.checkpoint()
    return docs.join(F.broadcast(languages) if languages.count() <= BROADCAST_LANGUAGES else languages, "lang", "left")


def counted(docs: DataFrame) -> DataFrame:
    """The counts that the rules need, and both histograms as shares."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), text.alias("text"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"))
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Most of a text is small letters and spaces: the other classes are counted in what is left.
    rest = F.length("rest")
    classes = [rest - F.length(F.regexp_replace("rest", kind + "+", "")) for kind in CLASSES]
    white = F.length("text") - F.length("joined")
    return (with_language(docs, common_words(docs))
            .withColumn("joined", F.array_join("words", ""))
            .withColumn("rest", F.regexp_replace("joined", "[a-z]+", ""))
            .select("doc_id", "lang", F.size("words").cast("long").alias("n_words"),
                    F.length("joined").cast("long").alias("word_chars"),
                    (rest - F.length(F.regexp_replace("rest", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
                    shares(F.array(white, F.length("joined") - rest, *classes, rest - reduce(Column.__add__, classes))).alias("classes"),
                    let(let(F.filter("words", lambda w: F.array_contains("common_words", w)), lambda found: F.transform(
                        "common_words", lambda w: F.size(found) - F.size(F.array_remove(found, w)))),
                        lambda n: shares(F.concat(n, F.array(F.size("words") - F.aggregate(n, F.lit(0), lambda a, b: a + b))))
                        ).alias("common")))


def shares(counts: Column) -> Column:
    return let(counts, lambda c: let(F.aggregate(c, F.lit(0), lambda a, b: a + b), lambda total: F.transform(
        c, lambda n: n / F.greatest(total, F.lit(1)))))


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 to 1."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        F.zip_with(a, b, lambda x, y: (part(x, y) + part(y, x)) / 2), F.lit(0.0), lambda s, x: s + x)))


def average(histogram: str, size: int) -> Column:
    return F.array(*(F.avg(F.get(histogram, F.lit(i))) for i in range(size))).alias(f"average_{histogram}")


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdicts for every document; its distances are null where none applies."""
    counts = counted(docs).withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                                      | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).checkpoint()
    long_enough = F.col("n_words") >= LEAST_WORDS
    averages = counts.where(long_enough & ~F.col("base_failed") & F.col("common").isNotNull()).groupBy("lang").agg(
        average("classes", len(CLASSES) + 3), average("common", COMMON_WORDS + 1))
    from_average = {f"{name}_distance": F.when(long_enough & F.col("average_common").isNotNull(), distance(F.col(histogram), F.col(f"average_{histogram}")))
                    for name, histogram in (("class", "classes"), ("word", "common"))}
    return with_language(counts, averages).withColumns(from_average).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("class_distance", F.lit(0.0)) <= CLASS_LIMIT)
         & (F.coalesce("word_distance", F.lit(0.0)) <= WORD_LIMIT)).alias("kept"), "class_distance", "word_distance")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge(table(spark, tables_dir, "documents"))
