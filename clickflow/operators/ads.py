"""Operators over ad clicks, shared by the batch jobs and the stream jobs.

Counting is always a keyed aggregate with partial aggregation, so a bot
account holding a large share of the clicks is pre-summed in every map task
before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.adlog import click_columns, is_click, reject_reason
from clickflow.functions.timefmt import floor_ms, ms_to_timestamp, utc_text
from clickflow.operators.ranking import top_n_per_group

DEFAULT_THRESHOLD = 100
BUCKET_MS = 10_000
WINDOW_MS = 60_000
SLIDE_MS = 20_000


def decode_clicks(lines: DataFrame, keep: tuple = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Typed clicks from raw records; records that are not clicks give no row."""
    cols = click_columns(F.col("value"))
    return lines.where(is_click()).select(
        *keep, *[c.alias(name) for name, c in cols.items()]
    )


def rejected_records(lines: DataFrame) -> DataFrame:
    """Records that are not clicks, with the first reason that applies."""
    return lines.select(
        "kafka_partition", "kafka_offset", "value", reject_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def click_counts(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks per key, column ``click_count``."""
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def sum_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Roll counts up to fewer keys, e.g. cities to their area."""
    return counts.groupBy(*keys).agg(F.sum("click_count").cast("long").alias("click_count"))


def threshold_users(user_counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with some (date, ad) count at or above ``threshold``.

    Returns the first such date and the largest such count per user.
    """
    return (
        user_counts.where(F.col("click_count") >= F.lit(threshold))
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("click_count").cast("long").alias("max_daily_clicks"),
        )
    )


def drop_banned(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Clicks whose user id text is not in ``banned.user_id``.

    A ban list only grows, so no broadcast is forced: adaptive execution
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    return clicks.join(banned.select("user_id").distinct(), "user_id", "left_anti")


def bucket_counts(clicks: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Clicks per ``bucket_ms`` bucket of event time, empty buckets omitted."""
    start = floor_ms(F.col("ts_ms"), bucket_ms)
    counted = clicks.groupBy(start.alias("bucket_ms")).agg(F.count(F.lit(1)).alias("click_count"))
    return counted.select(
        ms_to_timestamp(F.col("bucket_ms")).alias("bucket_start"),
        utc_text(F.col("bucket_ms")).alias("bucket_label"),
        "click_count",
    )


def trend_counts(
    clicks: DataFrame,
    window_ms: int = WINDOW_MS,
    slide_ms: int = SLIDE_MS,
    bucket_ms: int = BUCKET_MS,
) -> DataFrame:
    """Clicks per (window_end, bucket) for sliding windows of event time.

    A click at t lies in the windows ending at t - t mod slide + i * slide
    for i = 1 .. window/slide.  Each click is expanded into those few window
    ends (a fixed fan-out, not a join) and counted once per window.
    """
    n = window_ms // slide_ms
    first_end = floor_ms(F.col("ts_ms"), slide_ms) + F.lit(slide_ms)
    ends = F.sequence(first_end, first_end + F.lit((n - 1) * slide_ms), F.lit(slide_ms))
    expanded = clicks.select(
        F.explode(ends).alias("end_ms"), floor_ms(F.col("ts_ms"), bucket_ms).alias("bucket_ms")
    )
    counted = expanded.groupBy("end_ms", "bucket_ms").agg(F.count(F.lit(1)).alias("click_count"))
    return with_trend_labels(counted)


def with_trend_labels(counted: DataFrame) -> DataFrame:
    """Turn (end_ms, bucket_ms, click_count) into the trend's output columns."""
    return counted.select(
        ms_to_timestamp(F.col("end_ms")).alias("window_end"),
        ms_to_timestamp(F.col("bucket_ms")).alias("bucket_start"),
        utc_text(F.col("bucket_ms")).alias("bucket_label"),
        "click_count",
    )


def top_ads(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ads per (date, area) by count, ties by ad id, with rank."""
    return top_n_per_group(
        area_counts, ["date", "area"], [F.desc("click_count"), F.asc("ad_id")], n
    )


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """Fold ranked ads into ``{"<ad_id>":<count>,...}`` per (date, area), in rank order, and as the array ``ads``.

    Each group holds at most n ranked rows, so collecting them is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "ad_id", "click_count")))
    ads = F.transform(entries, lambda e: F.struct(e["ad_id"].alias("ad_id"), e["click_count"].alias("click_count")))
    return ranked.groupBy("date", "area").agg(ads.alias("ads")).select("date", "area", F.to_json(F.map_from_entries("ads")).alias("top_ads_json"), "ads")


def arrival_batch(arrival_ts: str = "arrival_ts", interval_ms: int = 5_000):
    """Delivery batch of a record: its arrival time's ``interval_ms`` slot of epoch time."""
    return F.floor(F.unix_millis(F.col(arrival_ts)) / F.lit(interval_ms))


def batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, ad_id, user_id, batch), column ``n``."""
    return clicks.groupBy("date", "ad_id", "user_id", "batch").agg(F.count(F.lit(1)).alias("n"))


def ban_counter_step(
    per_batch: DataFrame,
    prior_counts: DataFrame,
    prior_bans: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
):
    """Apply ordered delivery batches to per-user ban counters.

    ``per_batch`` holds click counts ``n`` per (date, ad_id, user_id, batch)
    (``batch_counts``), where ``batch`` orders the deliveries; ``prior_counts`` (date, ad_id, user_id, click_count) and
    ``prior_bans`` (user_id, ban_batch) are the state left by earlier
    batches.  A click in batch k is dropped when its user was banned in a
    batch before k; any other click adds 1 to its counter.  A user is banned
    in the first batch after which one of their counters reaches
    ``threshold``.

    Because no click of a user is dropped before their ban, the counter after
    batch k is the prior count plus the running sum of all their clicks up to
    k.  A window per counter over its batch totals, with the prior count as
    a leading pseudo-batch, finds the crossing batch, so any number of
    deliveries is applied in one pass, exactly as if they had arrived one at
    a time.

    After the per-batch aggregate the rows are partitioned by user once; the
    window, the ban decision and the admission then all run within those
    partitions.  A user's rows are bounded by dates x ads x batches, not by
    their click volume, so a bot account does not overload a task.

    Returns (increments, new_bans): admitted clicks per counter in these
    batches, and (user_id, ban_batch) for users banned by them.
    """
    keys = ["date", "ad_id", "user_id"]
    before_all = F.lit(-(2**63)).cast("long")
    prior = prior_counts.select(*keys, before_all.alias("batch"), F.col("click_count").alias("n"))
    rows = per_batch.unionByName(prior).repartition("user_id")
    known = prior_bans.groupBy("user_id").agg(F.min("ban_batch").alias("ban_batch"))

    running = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    new_bans = (
        rows.join(known, "user_id", "left_anti")
        .withColumn("cum", F.sum("n").over(running))
        .where((F.col("batch") > before_all) & (F.col("cum") >= F.lit(threshold)))
        .groupBy("user_id")
        .agg(F.min("batch").alias("ban_batch"))
    )

    bans = known.unionByName(new_bans)
    increments = (
        rows.where(F.col("batch") > before_all)
        .join(bans, "user_id", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
        .groupBy(*keys)
        .agg(F.sum("n").cast("long").alias("click_count"))
    )
    return increments, new_bans
