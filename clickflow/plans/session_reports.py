"""Reports on whole sessions: how many are open at once, and how long pages are looked at."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.functions.timefmt import ms_to_timestamp, utc_day
from clickflow.operators import sessions as S
from clickflow.plans.duckdb_terms import ACTION_MS
from clickflow.sources.tables import read_actions
from clickflow.workspace import run_dir

DAY_SECONDS = 86_400

# Rank error of a stored summary: well below one percent, also after merging.
SKETCH_SIZE = 800

DATE_RANGES = (("2026-03-01", "2026-03-07"), ("2026-03-05", "2026-03-25"), ("2026-03-01", "2026-04-02"))


def peak_open_sessions(actions: DataFrame) -> DataFrame:
    """Most sessions open in one second of each day that has an action, and the first such second.

    A session is open from its first to its last action.  Openings and closings
    are added up per second and then per day.  The days' sums tell how many
    sessions each day starts with, so every day finds its own peak, and no task
    sees more than one day's seconds.
    """
    timed = actions.select("session_id", F.floor(A.action_ms() / 1000).alias("second")).where("second is not null")
    spans = timed.groupBy("session_id").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    change = lambda second, by: F.struct(second.alias("second"), F.lit(by).alias("change"))
    changes = spans.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    day = F.floor(F.col("second") / DAY_SECONDS).alias("day")
    # The first second of a day with an action is always looked at.
    day_starts = timed.select(day).distinct().select((F.col("day") * DAY_SECONDS).alias("second"), F.lit(0).alias("change"), F.lit(1).alias("active"))
    per_second = (
        changes.withColumn("active", F.lit(0)).unionByName(day_starts)
        .groupBy("second").agg(F.sum("change").alias("change"), F.max("active").alias("active"))
        .withColumn("day", day)
    )
    per_day = per_second.groupBy("day").agg(F.sum("change").alias("change"), F.max("active").alias("active"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_day.select("day", "active", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("carried")).where("active = 1")
    so_far = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("carried") + F.sum("change").over(so_far)
    peak = F.max(F.struct("open", (-F.col("second")).alias("before"))).alias("peak")
    return (
        per_second.drop("active").join(carried.drop("active"), "day").withColumn("open", level)
        .groupBy("day").agg(peak)
        .select(
            utc_day(F.col("day") * DAY_SECONDS * 1000).alias("date"),
            F.col("peak.open").alias("peak_sessions"),
            ms_to_timestamp(-F.col("peak.before") * 1000).alias("peak_ts"),
        )
    )


def dwell_summaries(actions: DataFrame) -> DataFrame:
    """Per logged day and page: number of dwell times and a quantile sketch of them, which can be merged."""
    samples = S.next_actions(actions, carry=("page_id", "date"), ties=("page_id", "date"))
    dwell = (F.col("next_ms") - F.col("ms")).alias("dwell_ms")
    return samples.select("date", "page_id", dwell).groupBy("date", "page_id").agg(
        F.count("*").alias("sample_count"), F.kll_sketch_agg_bigint("dwell_ms", SKETCH_SIZE).alias("sketch")
    )


def dwell_quantiles(summaries: DataFrame, ranges: Sequence[tuple[str, str]] = DATE_RANGES) -> DataFrame:
    """Median and 95th percentile dwell per page for ranges of days, both ends included, from stored summaries."""
    listed = F.array(*(F.struct(F.lit(first).alias("start_date"), F.lit(last).alias("end_date")) for first, last in ranges))
    within = F.filter(listed, lambda r: F.col("date").between(r["start_date"], r["end_date"]))
    merged = (
        summaries.select(F.inline(within), "page_id", "sample_count", "sketch")
        .groupBy("start_date", "end_date", "page_id")
        .agg(F.sum("sample_count").alias("sample_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.select(
        "start_date", "end_date", "page_id", "sample_count", quantile(0.5).alias("median_ms"), quantile(0.95).alias("p95_ms")
    )


def peak_open_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_open_sessions(read_actions(spark, data_dir))


def dwell_time_quantiles_job(spark: SparkSession, data_dir: str, ranges: Sequence[tuple[str, str]] = DATE_RANGES) -> DataFrame:
    """Store the summaries of all days, then answer every range from them alone."""
    path = run_dir(spark, "dwell_summaries")
    dwell_summaries(read_actions(spark, data_dir)).write.parquet(path)
    return dwell_quantiles(spark.read.parquet(path), ranges)


# --- expected results as SQL (DuckDB) ---------------------------------------------------

PEAK_OPEN_SESSIONS_SQL = f"""
WITH timed AS (SELECT session_id, {ACTION_MS} // 1000 AS s FROM user_visit_action WHERE {ACTION_MS} IS NOT NULL),
spans AS (SELECT min(s) AS first, max(s) AS last FROM timed GROUP BY session_id),
days AS (SELECT DISTINCT s // {DAY_SECONDS} AS day FROM timed),
moments AS (
  SELECT day, day * {DAY_SECONDS} AS s FROM days
  UNION SELECT first // {DAY_SECONDS}, first FROM spans
), counted AS (
  SELECT day, m.s, count(*) FILTER (last IS NOT NULL) AS n
  FROM moments m LEFT JOIN spans ON first <= m.s AND last >= m.s GROUP BY ALL
)
SELECT strftime(epoch_ms(day * {DAY_SECONDS * 1000}), '%Y-%m-%d') AS date, n AS peak_sessions, epoch_ms(s * 1000) AS peak_ts
FROM counted QUALIFY row_number() OVER (PARTITION BY day ORDER BY n DESC, s) = 1
"""
