"""Key-field-value layouts of the serving store.

The stream jobs keep their counters, rankings and ban sets in keyed tables;
a serving store (a hash per key, a field per counter) wants them flattened.
Composite fields join their parts with ``_`` and are not escaped, so parts
containing ``_`` can make two counters share a field; such counters are
summed into one row, as an increment-based store would.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import ads as AD
from clickflow.plans import ad_clicks as AC
from clickflow.sources.tables import read_ad_log, read_blacklist_seed


def key_value_counters(counts: DataFrame, hash_key: str, parts: list[str], value: str = "click_count") -> DataFrame:
    """(hash_key, field, value) with ``field`` = parts joined by '_' and coinciding fields summed."""
    laid = counts.select(
        F.lit(hash_key).alias("hash_key"),
        F.concat_ws("_", *[F.col(p) for p in parts]).alias("field"),
        F.col(value).alias("value"),
    )
    return laid.groupBy("hash_key", "field").agg(F.sum("value").cast("long").alias("value"))


def ad_clicks_key_value_export(city_counts: DataFrame) -> DataFrame:
    """Daily area, city and ad counters in hash ``date:area:city:ads``."""
    return key_value_counters(city_counts, "date:area:city:ads", ["date", "area", "city", "ad_id"])


def top_ads_key_value_export(top_ads: DataFrame) -> DataFrame:
    """One hash per day ``top3_ads_per_day:<date>``, field area, value the ranking JSON."""
    return top_ads.select(
        F.concat(F.lit("top3_ads_per_day:"), F.col("date")).alias("hash_key"),
        F.col("area").alias("field"),
        F.col("top_ads_json").alias("value"),
    )


def blacklist_counter_key_value_export(counters: DataFrame, bans: DataFrame) -> DataFrame:
    """Ban counters in hash ``data:ads:user:click`` and banned users in set ``blacklist1``."""
    counts = key_value_counters(counters, "data:ads:user:click", ["date", "ad_id", "user_id"])
    members = bans.select(
        F.lit("blacklist1").alias("hash_key"),
        F.col("user_id").alias("field"),
        F.lit(None).cast("string").alias("value"),
    ).distinct()
    return counts.select("hash_key", "field", F.col("value").cast("string")).unionByName(members)


def ad_clicks_key_value_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving layout of the daily area, city and ad counters.

    The counters are those the click-count stream keeps; the final totals
    do not depend on micro-batch boundaries, so they are computed here in
    one batch pass over the same log.
    """
    return ad_clicks_key_value_export(AC.ad_city_daily_counts(spark, data_dir))


def top_ads_key_value_export_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Serving layout of the daily top ads per area.

    An ad's count in an area is the sum of its city counters, the same
    counters the daily click stream keeps.
    """
    area_counts = AD.sum_counts(AC.ad_city_daily_counts(spark, data_dir), ["date", "area", "ad_id"])
    return top_ads_key_value_export(AC.top_ads_per_area(area_counts, n))


def blacklist_counter_key_value_export_job(
    spark: SparkSession, data_dir: str, threshold: int = AD.DEFAULT_THRESHOLD
) -> DataFrame:
    """Serving layout of the ban counters and the ban set.

    Counters and bans are those of the ban-counter stream with deliveries
    in 5-second arrival slots, computed in one batch pass.
    """
    counters, bans = AC.ban_counters(
        AD.decode_clicks(read_ad_log(spark, data_dir), keep=("arrival_ts",)),
        read_blacklist_seed(spark, data_dir),
        threshold,
    )
    return blacklist_counter_key_value_export(counters, bans)


# --- expected results as SQL (DuckDB) ---------------------------------------------

AD_CLICKS_KEY_VALUE_EXPORT_SQL = f"""
SELECT 'date:area:city:ads' AS hash_key, concat_ws('_', date, area, city, ad_id) AS field,
       CAST(sum(click_count) AS BIGINT) AS value
FROM ({AC.AD_CITY_DAILY_COUNTS_SQL}) GROUP BY 1, 2
"""

TOP_ADS_KEY_VALUE_EXPORT_SQL = f"""
SELECT 'top3_ads_per_day:' || date AS hash_key, area AS field, top_ads_json AS value
FROM ({AC.TOP_ADS_SQL})
"""

BLACKLIST_COUNTER_KEY_VALUE_EXPORT_SQL = f"""
SELECT 'data:ads:user:click' AS hash_key, concat_ws('_', date, ad_id, user_id) AS field,
       CAST(CAST(sum(click_count) AS BIGINT) AS VARCHAR) AS value
FROM ({AC.BLACKLIST_COUNTERS_SQL}) GROUP BY 1, 2
UNION ALL
SELECT DISTINCT 'blacklist1', user_id, CAST(NULL AS VARCHAR)
FROM (SELECT user_id FROM blacklist_seed
      UNION SELECT user_id FROM ({AC.BLACKLIST_COUNTERS_SQL}) WHERE click_count >= 100)
"""
