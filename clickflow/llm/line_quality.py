"""Rule-based quality with lines that repeat across documents of one host.

The first rules look at a text alone: too few words, or too many words in
passages that the text repeats.  The last counts, for every line of a
host, the documents it stands in; lines above the limit are boilerplate, and a
document that keeps too little without them is rejected.  Copies of a text
count once: documents of a host are told apart by the hash of all their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.storage import documents_of, written

LINE_DOCUMENTS = 100
LEFT_SHARE = 0.5
LEFT_WORDS = 20
WINDOW = 8

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """Words of a trimmed text; an empty text has none."""
    trimmed = F.trim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))


def _paired(hashes: str, step: int) -> Column:
    """Hash of each element with the one ``step`` later."""
    n = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


def repeated_words(table: DataFrame, words: str) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of eight that the text holds at least twice.

    Window hashes carry their position in the low bits, so one sort puts equal
    windows side by side and in order.
    """
    table = (
        table.withColumn("_h1", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_h2", _paired("_h1", 1))
        .withColumn("_h4", _paired("_h2", 2))
        .withColumn("_h8", _paired("_h4", 4))
        .withColumn("_span", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("_h8") + F.lit(2)))).cast("long"))
        .withColumn("_sorted", F.sort_array(F.transform("_h8", lambda h, i: h - F.pmod(h, F.col("_span")) + i)))
    )
    n = F.greatest(F.size("_sorted") - 1, F.lit(0))
    place = lambda x: F.pmod(x, F.col("_span"))
    twins = F.zip_with(
        F.slice("_sorted", F.lit(1), n),
        F.slice("_sorted", F.lit(2), n),
        lambda a, b: F.when(a - place(a) == b - place(b), F.array(place(a), place(b))),
    )
    table = table.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))))
    m = F.greatest(F.size("_places") - 1, F.lit(0))
    steps = F.zip_with(
        F.slice("_places", F.lit(1), m), F.slice("_places", F.lit(2), m), lambda a, b: F.least(b - a, F.lit(WINDOW).cast("long"))
    )
    covered = F.aggregate(steps, F.lit(WINDOW).cast("long"), lambda total, step: total + step)
    return table.withColumn("n_repeat_words", F.when(F.size("_places") > 0, covered).otherwise(F.lit(0).cast("long"))).drop(
        "_h1", "_h2", "_h4", "_h8", "_span", "_sorted", "_places"
    )


def text_profile(documents: DataFrame) -> DataFrame:
    """Counts of every text and its lines (hash and words), one row per document."""
    text = F.col("text")
    rows = documents.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("doc_id", "host", "text", words_of(text).alias("words"))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda s: F.trim(s, F.lit(SPACE_CHARS)) != ""))
    line = lambda s: F.struct(
        F.xxhash64(F.lower(F.regexp_replace(F.trim(s, F.lit(SPACE_CHARS)), SPACE, " "))).alias("hash"),
        F.size(F.split(F.trim(s, F.lit(SPACE_CHARS)), SPACE)).alias("words"),
    )
    counts = repeated_words(rows, "words").select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform("lines", line).alias("lines"),
    )
    return counts


def boilerplate_words(profile: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Words of each document in lines that more than ``line_documents`` documents of its host hold."""
    lines = (
        profile.select("row", "host", F.xxhash64("lines").alias("print"), F.explode("lines").alias("line"))
        .select("row", F.xxhash64(F.coalesce("host", F.lit("")), "line.hash").alias("key"), "print", "line.words")
    )
    frequent = (
        lines.groupBy("key", "print").agg(F.lit(1).alias("one")).groupBy("key").count().where(F.col("count") > line_documents)
    )
    return lines.join(frequent.select("key"), "key").groupBy("row").agg(F.sum("words").alias("n_boilerplate_words"))


def line_quality(documents: DataFrame, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks fewer than 20 words or more than 30% of the words in
    repeated passages.  Documents that lose words to boilerplate lines are
    rejected when less than half of their words or fewer than 20 are left.
    A null source is a host of its own; null texts have no words and fail.
    """
    profile = written(documents.sparkSession, text_profile(documents), "line-profile")
    rows = profile.drop("lines", "host").join(boilerplate_words(profile, line_documents), "row", "left")
    lost = F.coalesce("n_boilerplate_words", F.lit(0))
    left = F.col("n_words") - lost
    depleted = (lost > 0) & ((left < LEFT_WORDS) | (left < LEFT_SHARE * F.col("n_words")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), lost.alias("n_boilerplate_words"),
    )


def line_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    return line_quality(documents_of(spark, folder))
