"""A mix of sources by target weights, drawn as whole documents.

The words of all documents are shared out over the sources by weight, and the
words of a source over its documents by length, so every document gets an
expected number of copies.  The whole part of that number is certain.  The rest
is the chance of one more copy, drawn by Pareto order sampling: documents are
ranked by the odds of a random number over the odds of their chance, and a
source takes them in that order until its target is full.

The random number is a hash of the document, so runs agree.  The cut is found
in two steps, sums per range of ranks and then the documents of the range where
the target is reached, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import documents_of, written

WORD = r"[^\x20\x09-\x0D]++"
MAX_COPIES = 3
LENGTH_POWER = 0.25
RANGE_ROWS = 2000
SEED = 11


def with_fill_level(items: DataFrame, total: str, weight: str, limit: str, keys: list[str]) -> DataFrame:
    """Add ``level`` per group of ``keys``: shares of least(limit, level * weight) add up to ``total``.

    With the items that fill first in front, every split into "full" and "not
    full" gives a level that is too low or right, so the highest one is right.
    An item without weight must have no limit either.
    """
    order = Window.partitionBy(*keys).orderBy(F.when(F.col(weight) > 0, F.col(limit) / F.col(weight)))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col(total) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    split = items.withColumn("level", F.when(F.col(weight) > 0, left / F.sum(weight).over(onward)))
    return split.withColumn("level", F.max("level").over(Window.partitionBy(*keys)))


def source_targets(sizes: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source gives to the mix: source, source_size, target.

    All words are shared by weight; a source gives at most ``max_copies`` times
    its own, and the others take over what it cannot.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _with_source(sources, weights.select("source", "weight"), "left").select(
        "source",
        "source_size",
        F.sum("source_size").over(Window.partitionBy()).alias("total"),
        F.when(F.col("source_size") > 0, F.col("weight")).otherwise(0).alias("weight"),
    )
    limited = weighted.fillna(0, "weight").withColumn("limit", F.when(F.col("weight") > 0, max_copies * F.col("source_size")).otherwise(0))
    share = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
    return with_fill_level(limited, "total", "weight", "limit", []).select("source", "source_size", share.alias("target"))


def _walk(documents: str, rest: str) -> Column:
    """Go down the ranks and take every document that still fits into ``rest`` words.

    Gives the ranks taken; at the end the shortest one left out is added if the
    mix comes closer to its target with it.
    """
    return F.expr(
        f"""reduce({documents},
            named_struct('rest', {rest}, 'taken', cast(array() as array<double>), 'short', cast(null as struct<size: bigint, place: double>)),
            (s, d) -> if(d.size <= s.rest,
                named_struct('rest', s.rest - d.size, 'taken', array_append(s.taken, d.place), 'short', s.short),
                named_struct('rest', s.rest, 'taken', s.taken, 'short', least(s.short, named_struct('size', d.size, 'place', d.place)))),
            s -> if(s.short.size < 2 * s.rest, array_append(s.taken, s.short.place), s.taken))"""
    )


def _sized(documents: DataFrame, *kept: Column | str, seed: int) -> DataFrame:
    """``kept``, source, words and a random number between 0 and 1 of every document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return documents.select(
        *kept,
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ((bits + 0.5) / F.lit(2.0**53)).alias("draw"),
    )


def _worth(length_power: float) -> Column:
    """How much a word counts by its document's length, as a whole number so that sums are exact."""
    return F.round(1000 * F.pow(F.col("size").cast("double"), F.lit(length_power))).cast("long")


def _expected(sized: DataFrame, levels: DataFrame, max_copies: int, length_power: float) -> DataFrame:
    """Add each document's certain copies and its place between 0 and 1 in the order for one more.

    The place is null where no further copy is possible.
    """
    share = F.least(F.col("level") * _worth(length_power), F.lit(float(max_copies)))
    chance, odds = F.col("expected") - F.col("whole"), F.col("draw") / (1 - F.col("draw"))
    return (
        _with_source(sized, levels)
        .withColumn("expected", F.when(F.col("size") > 0, F.coalesce(F.round(share, 9), F.lit(0.0))).otherwise(0.0))
        .withColumn("whole", F.floor("expected"))
        .withColumn("rank", F.when(chance > 0, odds / (chance / (1 - chance))))
        .withColumn("place", F.col("rank") / (1 + F.col("rank")))
        .drop("expected", "rank")
    )


def _with_copies(sized: DataFrame, weights: DataFrame, max_copies: int, length_power: float, stored: DataFrame) -> DataFrame:
    """Add source_size, target and copies to ``sized``; ``stored`` holds the same documents' sizes."""
    targets = source_targets(stored, weights, max_copies)
    words = F.col("n") * F.col("size")
    lengths = stored.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    lengths = lengths.select("source", (words * _worth(length_power)).alias("weight"), (max_copies * words).alias("limit"))
    filled = with_fill_level(_with_source(lengths, targets.select("source", "target")), "target", "weight", "limit", ["source"])
    by_source = filled.groupBy("source").agg(F.first("level").alias("level"))
    levels = written(sized.sparkSession, _with_source(targets, by_source, "left"), "source-levels")
    ends = written(sized.sparkSession, _sample_ends(_expected(stored, levels, max_copies, length_power)), "source-samples")
    ranged = _with_source(_expected(sized, levels, max_copies, length_power), ends, "left")
    taken = (F.floor(F.col("place") * F.col("ranges")) < F.col("cut")) | F.array_contains("chosen", F.col("place"))
    return ranged.withColumn("copies", F.col("whole") + F.coalesce(taken, F.lit(False)).cast("long"))


def mixed_sources(
    documents: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, length_power: float = LENGTH_POWER, seed: int = SEED
) -> DataFrame:
    """One row per document: its words, its source's words and target, and its copies in the mix.

    ``weights`` holds a weight per source (null is a source too); a source
    without one gives nothing.  Within a source the expected copies of a
    document grow with ``length_power`` of its length, up to ``max_copies``; 0
    treats all lengths alike.  Texts that are null or hold no word get no copy.
    Rows that repeat id and text are taken or left together.
    """
    stored = written(documents.sparkSession, _sized(documents, "doc_id", seed=seed), "document-sizes")
    mix = _with_copies(stored, weights, max_copies, length_power, stored)
    return mix.select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(
    documents: DataFrame, weights: DataFrame, max_copies: int = MAX_COPIES, length_power: float = LENGTH_POWER, seed: int = SEED
) -> DataFrame:
    """The mix itself: every document's row, with all its columns, once per copy that ``mixed_sources`` gives it."""
    stored = written(documents.sparkSession, _sized(documents, seed=seed), "document-sizes")
    whole = _sized(documents, F.struct("*").alias("document"), seed=seed)
    mix = _with_copies(whole, weights, max_copies, length_power, stored).where("copies > 0")
    return mix.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def _with_source(table: DataFrame, per_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join the columns of a table that holds one row per source; null matches null."""
    other = per_source.withColumnRenamed("source", "_source")
    return table.join(other, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _sample_ends(shared: DataFrame) -> DataFrame:
    """Where each source's sample ends: source, ranges, cut and the places chosen from the cut on.

    Places are dealt to about n / RANGE_ROWS ranges, at most the square root of
    n, so both the sums per range and the documents around the cut stay few.
    """
    sampled = shared.where("place is not null")
    count = F.count("*")
    plans = shared.groupBy("source").agg(
        F.ceil(F.least(F.sqrt(count), count / RANGE_ROWS)).alias("ranges"),
        (F.first("target") - F.sum(F.col("whole") * F.col("size"))).alias("wanted"),
    )
    ranged = _with_source(sampled, plans).withColumn("range", F.floor(F.col("place") * F.col("ranges")))
    below = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("source", "range", "ranges", "wanted").agg(F.sum("size").alias("words"))
    cuts = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(below), F.lit(0)))
        .where("before <= greatest(wanted, 0)")
        .groupBy("source", "ranges", "wanted")
        .agg(F.max("range").alias("cut"), F.max("before").alias("before"))
        .select("source", "ranges", "cut", (F.col("wanted") - F.col("before")).alias("rest"))
    )
    near = (
        _with_source(ranged.drop("ranges", "wanted"), cuts).where("range between cut and cut + 1")
        .groupBy("source", "ranges", "cut", "rest", "place").agg(F.sum("size").alias("size"))
        .groupBy("source", "ranges", "cut", "rest").agg(F.sort_array(F.collect_list(F.struct("place", "size"))).alias("around"))
    )
    return near.select("source", "ranges", "cut", _walk("around", "rest").alias("chosen"))


def cyclic_weights(documents: DataFrame, weights: int = 3) -> DataFrame:
    """Weights 1, 2, 3 and again from 1 for the sources in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select("source", (place % weights + 1).alias("weight"))


def mixed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix as large as all documents."""
    documents = documents_of(spark, folder)
    mix = mixed_sources(documents, cyclic_weights(documents))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
