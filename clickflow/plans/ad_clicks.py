"""Batch jobs over the ad-click topic archive.

They decode the raw records once and count clicks per day, ad, user, area
or time bucket; the stream jobs use the same operators per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import ads as AD
from clickflow.schemas import CLICK_COLUMNS
from clickflow.plans.duckdb_terms import AD_FIELDS, AD_IS_CLICK, CLICKS
from clickflow.sinks.tables import replace_table
from clickflow.sources.tables import read_ad_log, read_blacklist_seed

DATABASE = "clickflow"


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return AD.decode_clicks(read_ad_log(spark, data_dir))


def decode_ad_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks, one row per well-formed record, with its topic position."""
    return clicks(spark, data_dir)


def ad_log_quarantine_job(
    spark: SparkSession, data_dir: str, database: str = DATABASE, table: str = "ad_log_quarantine"
) -> DataFrame:
    """Store malformed records with the reason they were rejected; return the stored table."""
    return replace_table(AD.rejected_records(read_ad_log(spark, data_dir)), database, table)


def ad_user_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, ad and user: the measure the ban rule tests."""
    return AD.click_counts(clicks(spark, data_dir), ["date", "ad_id", "user_id"])


def ad_area_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area and ad, summed over cities."""
    return AD.click_counts(clicks(spark, data_dir), ["date", "area", "ad_id"])


def ad_city_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad over the whole log."""
    return AD.click_counts(clicks(spark, data_dir), ["date", "area", "city", "ad_id"])


def click_bucket_counts_job(spark: SparkSession, data_dir: str, bucket_ms: int = AD.BUCKET_MS) -> DataFrame:
    """Clicks per 10-second bucket of event time."""
    return AD.bucket_counts(clicks(spark, data_dir), bucket_ms)


def ban_threshold_users_job(spark: SparkSession, data_dir: str, threshold: int = AD.DEFAULT_THRESHOLD) -> DataFrame:
    """Users reaching the ban threshold on some ad and day, from the whole log."""
    return AD.threshold_users(ad_user_daily_counts_job(spark, data_dir), threshold)


def seed_blacklist_anti_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of users not on the seed ban list."""
    kept = AD.drop_banned(clicks(spark, data_dir), read_blacklist_seed(spark, data_dir))
    return kept.select(*CLICK_COLUMNS)


def approx_daily_ad_reach_job(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct users per ad and day, from a sketch of 2**precision buckets."""
    return clicks(spark, data_dir).groupBy("date", "ad_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(precision))).cast("long").alias("user_reach")
    )


def top_ads_per_area(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """``{"<ad>":<count>,...}`` of the top ``n`` ads per day and area."""
    return AD.top_ads_json(AD.top_ads(area_counts, n))


def ban_counters(
    clicks_df: DataFrame, seed: DataFrame, threshold: int = AD.DEFAULT_THRESHOLD, interval_ms: int = 5_000
):
    """Ban counters and ban list of the whole log, delivered in arrival-time batches.

    Batch k holds the records whose arrival time lies in the k-th
    ``interval_ms`` slot of epoch time; the seed users are banned before any
    batch.  Returns (counters, bans).
    """
    batched = clicks_df.select("date", "ad_id", "user_id", AD.arrival_batch("arrival_ts", interval_ms).alias("batch"))
    seed_bans = seed.select("user_id", F.lit(-1).cast("long").alias("ban_batch"))
    empty = clicks_df.sparkSession.createDataFrame([], "date string, ad_id string, user_id string, click_count long")
    increments, new_bans = AD.ban_counter_step(AD.batch_counts(batched), empty, seed_bans, threshold)
    bans = seed_bans.unionByName(new_bans.select("user_id", F.col("ban_batch").cast("long")))
    return increments, bans


# --- expected results as SQL (DuckDB) ---------------------------------------------

DECODE_AD_LOG_SQL = f"""
SELECT kafka_partition, kafka_offset, ts_ms, click_ts, date, area, city, user_id, ad_id FROM ({CLICKS})
"""

AD_LOG_QUARANTINE_SQL = f"""
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN value IS NULL THEN 'null'
            WHEN len({AD_FIELDS}) < 5 THEN 'too_few_fields'
            WHEN NOT regexp_full_match({AD_FIELDS}[1], '[0-9]{{1,18}}') THEN 'bad_time'
            ELSE 'empty_field' END AS reason
FROM ad_log_lines WHERE NOT coalesce({AD_IS_CLICK}, false)
"""

AD_USER_DAILY_COUNTS_SQL = f"""
SELECT date, ad_id, user_id, CAST(count(*) AS BIGINT) AS click_count FROM ({CLICKS}) GROUP BY 1, 2, 3
"""

AD_AREA_DAILY_COUNTS_SQL = f"""
SELECT date, area, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM ({CLICKS}) GROUP BY 1, 2, 3
"""

AD_CITY_DAILY_COUNTS_SQL = f"""
SELECT date, area, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM ({CLICKS}) GROUP BY 1, 2, 3, 4
"""

CLICK_BUCKET_COUNTS_SQL = f"""
SELECT epoch_ms(b) AS bucket_start, strftime(epoch_ms(b), '%Y-%m-%d %H:%M:%S') AS bucket_label,
       CAST(count(*) AS BIGINT) AS click_count
FROM (SELECT ts_ms - ts_ms % 10000 AS b FROM ({CLICKS})) GROUP BY b
"""

BAN_THRESHOLD_USERS_SQL = f"""
SELECT user_id, min(date) AS first_date, CAST(max(click_count) AS BIGINT) AS max_daily_clicks
FROM ({AD_USER_DAILY_COUNTS_SQL}) WHERE click_count >= 100 GROUP BY 1
"""

SEED_BLACKLIST_ANTI_JOIN_SQL = f"""
SELECT kafka_partition, kafka_offset, ts_ms, click_ts, date, area, city, user_id, ad_id
FROM ({CLICKS}) c WHERE user_id NOT IN (SELECT user_id FROM blacklist_seed)
"""

# Exact distinct counts; the job's estimates must lie within 5% of them.
DAILY_AD_REACH_EXACT_SQL = f"""
SELECT date, ad_id, CAST(count(DISTINCT user_id) AS BIGINT) AS user_reach FROM ({CLICKS}) GROUP BY 1, 2
"""

TOP_ADS_SQL = f"""
SELECT date, area,
       '{{' || string_agg('"' || ad_id || '":' || click_count, ',' ORDER BY rk) || '}}' AS top_ads_json
FROM (SELECT *, row_number() OVER (PARTITION BY date, area ORDER BY click_count DESC, ad_id) AS rk
      FROM ({AD_AREA_DAILY_COUNTS_SQL}))
WHERE rk <= 3 GROUP BY 1, 2
"""

# Ban counters with deliveries in 5-second arrival slots, threshold 100.  A
# user's ban batch is the first slot after which a running (date, ad) count
# reaches the threshold; their clicks count up to and including that slot.
BLACKLIST_COUNTERS_SQL = f"""
WITH per_batch AS (
  SELECT date, ad_id, user_id, epoch_ms(arrival_ts) // 5000 AS batch, count(*) AS n
  FROM ({CLICKS}) GROUP BY 1, 2, 3, 4
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY date, ad_id, user_id ORDER BY batch) AS cum FROM per_batch
), bans AS (
  SELECT user_id, min(batch) AS ban_batch FROM running WHERE cum >= 100 GROUP BY 1
)
SELECT r.date, r.ad_id, r.user_id, CAST(sum(r.n) AS BIGINT) AS click_count
FROM running r LEFT JOIN bans b ON b.user_id = r.user_id
WHERE r.user_id NOT IN (SELECT user_id FROM blacklist_seed)
  AND (b.ban_batch IS NULL OR r.batch <= b.ban_batch)
GROUP BY 1, 2, 3
"""

BLACKLIST_SQL = f"""
SELECT user_id FROM blacklist_seed
UNION
SELECT user_id FROM ({AD_USER_DAILY_COUNTS_SQL}) WHERE click_count >= 100
"""
