"""Exact duplicates of whole texts, with frequent texts settled before the shuffle.

Texts are equal when they agree after every run of ASCII white space became
one space.  A frequent-items pass (Misra-Gries) names the few digests that may
hold more than ``HOT_SHARE`` of the rows.  Their exact winners are broadcast
and remove the losers where they are read; all other rows meet their equals in
an ordinary shuffle, where no group exceeds that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import documents_of, written

HOT_SHARE = 0.0005

EXACT_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with white space runs as single spaces."""
    one_spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.unhex(F.sha2(one_spaced, 256))


def frequent_winners(digests: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """Smallest id and size of every group above ``hot_share`` of the rows.

    At most 1 / hot_share rows; some smaller groups may be among them.
    """
    keyed = digests.withColumn("key", F.xxhash64("digest"))
    items = keyed.stat.freqItems(["key"], hot_share)
    suspects = items.select(F.explode("key_freqItems").alias("key"))
    return (
        keyed.join(F.broadcast(suspects), "key")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("hot_id"), F.count("*").alias("hot_size"))
    )


def exact_groups(documents: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """One row per document: the equal document that stays and the group's size.

    The smallest doc_id of equal texts stays; a null id stays only in a group
    without any id.  Of rows that repeat id and text, one is marked as kept.
    Null texts count as empty texts, which equal each other.
    """
    spark = documents.sparkSession
    digests = written(spark, documents.select("doc_id", text_digest(F.col("text")).alias("digest")), "text-digests")
    rows = digests.join(F.broadcast(frequent_winners(digests, hot_share)), "digest", "left")
    loses = F.col("hot_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("hot_id"))
    removed = rows.where(loses).select(
        "doc_id", F.col("hot_id").alias("keep_id"), F.col("hot_size").alias("group_size"), F.lit(False).alias("kept"), "digest"
    )
    same = Window.partitionBy("digest")
    settled = rows.where(~loses).select(
        "doc_id",
        F.min("doc_id").over(same).alias("keep_id"),
        F.coalesce("hot_size", F.count("*").over(same)).alias("group_size"),
        (F.row_number().over(same.orderBy(F.col("doc_id").asc_nulls_last())) == 1).alias("kept"),
        "digest",
    )
    return removed.unionByName(settled).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def drop_exact_copies(documents: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """The documents that stay, with all their columns."""
    digest, hot_id, rank = "_text_digest", "_hot_id", "_copy_rank"
    rows = documents.withColumn(digest, text_digest(F.col("text")))
    digests = written(documents.sparkSession, rows.select("doc_id", F.col(digest).alias("digest")), "text-digests")
    winners = frequent_winners(digests, hot_share).select(F.col("digest").alias(digest), F.col("hot_id").alias(hot_id))
    left = rows.join(F.broadcast(winners), digest, "left").where(F.col(hot_id).isNull() | (F.col("doc_id") == F.col(hot_id)))
    first = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn(rank, F.row_number().over(first)).where(F.col(rank) == 1).select(*documents.columns)


def exact_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return exact_groups(documents_of(spark, folder))
