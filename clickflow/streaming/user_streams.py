"""Stream jobs that follow single users: resent clicks, click sessions, and orders after clicks.

Clicks count when they arrive between their own time and ``ACCEPTED`` later.
The topic is read in order of arrival, so once an arrival time is seen, no click
older than that by more than ``ACCEPTED`` can still count.  That bounds what the
jobs have to remember.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.actions import ORDER, action_ms, action_type
from clickflow.functions.timefmt import floor_ms, ms_to_timestamp, utc_day
from clickflow.operators import ads as AD
from clickflow.plans.duckdb_terms import ACTION_MS, ACTION_TYPE, CLICKS
from clickflow.schemas import AD_CLICKS
from clickflow.sinks import batches as B
from clickflow.streaming.ad_streams import _writer

ACCEPTED_DAYS = 3
ACCEPTED_MS = ACCEPTED_DAYS * 86_400_000

# Spark also drops rows exactly at the watermark, so it trails by a second more.
WATERMARK = f"{ACCEPTED_DAYS} days 1 second"

# Days by which an order may be logged later than it happened.
LOGGED_LATE_DAYS = 2

GAP_MINUTES = 30
WITHIN_MINUTES = 30


def accepted_clicks(topic: DataFrame, keep: tuple = ()) -> DataFrame:
    """Clicks that arrive in time, with ``arrival_ts``."""
    late = F.unix_micros("arrival_ts") - F.unix_micros("click_ts")
    return AD.decode_clicks(topic, keep=(*keep, "arrival_ts")).where(late.between(0, ACCEPTED_MS * 1000))


# --- each click once ------------------------------------------------------------------


def start_resent_clicks_removed(topic: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass on each click once: the copy that arrives first.

    Spark's state holds every click until no copy can count any more.  A click
    is new when it was first seen at the time of the current batch, which a
    replayed batch keeps.
    """
    B.start_table(topic.sparkSession, table, AD_CLICKS)
    clicks = accepted_clicks(topic, ("kafka_partition", "kafka_offset")).withColumn("batch_ts", F.current_timestamp())
    firsts = (
        clicks.withWatermark("click_ts", WATERMARK)
        .groupBy("click_ts", "ts_ms", "area", "city", "user_id", "ad_id")
        .agg(F.min(F.struct("arrival_ts", "kafka_partition", "kafka_offset")).alias("first"), F.min("batch_ts").alias("seen"))
        .where(F.col("seen") == F.current_timestamp())
        .select("first.kafka_partition", "first.kafka_offset", "ts_ms", "click_ts", utc_day(F.col("ts_ms")).alias("date"), "area", "city", "user_id", "ad_id")
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        B.write_batch(rows, table, AD_CLICKS, batch_id)

    return _writer(firsts, "resent_clicks_removed", checkpoint, trigger, "update").foreachBatch(write_batch).start()


def read_resent_clicks_removed(spark: SparkSession, table: str) -> DataFrame:
    return B.all_rows(spark, table, AD_CLICKS).drop("batch_id")


# --- click sessions ---------------------------------------------------------------------

SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("end_ms", T.LongType()),
        T.StructField("click_count", T.LongType()),
        T.StructField("ads", T.ArrayType(T.StringType())),
        T.StructField("is_open", T.BooleanType()),
    ]
)


def click_stretches(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Clicks of a user within one slot of ``gap_ms``, which always share a session.

    Slots are summed up in the map tasks, so a bot's clicks never meet in one.
    """
    slots = clicks.groupBy("user_id", floor_ms(F.col("ts_ms"), gap_ms))
    return slots.agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count("*").alias("click_count"), F.collect_set("ad_id").alias("ads")
    ).select("user_id", "start_ms", "end_ms", "click_count", "ads")


def joined_sessions(stretches: DataFrame, gap_ms: int) -> DataFrame:
    """Stretches and sessions of a user less than ``gap_ms`` apart, joined into sessions."""
    by_start = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    end_before = F.max("end_ms").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("start_ms") - end_before >= gap_ms, F.lit(True)).cast("int")
    return (
        stretches.withColumn("starts", starts)
        .withColumn("number", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "number")
        .agg(
            F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("click_count").alias("click_count"),
            F.array_distinct(F.flatten(F.collect_list("ads"))).alias("ads"),
        )
        .drop("number")
    )


def start_click_sessions(
    topic: DataFrame, table: str, checkpoint: str, gap_minutes: int = GAP_MINUTES, trigger: dict | None = None
) -> StreamingQuery:
    """Group each user's clicks into sessions that end with a pause of ``gap_minutes``.

    A batch joins its clicks with the sessions the batch before left open, so a
    late click can extend a session or join two.  It stores the sessions that
    no later click can change for good, and the others for the next batch.
    """
    spark, gap_ms = topic.sparkSession, gap_minutes * 60_000
    B.start_table(spark, table, SESSIONS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        still_open = B.rows_before(spark, table, SESSIONS, batch_id, full_every=1).where("is_open").drop("is_open", "batch_id")
        sessions = joined_sessions(still_open.unionByName(click_stretches(accepted_clicks(batch), gap_ms)), gap_ms)
        arrived = batch.agg(F.max(F.unix_millis("arrival_ts"))).first()[0] or 0
        is_open = F.col("end_ms") + gap_ms > arrived - ACCEPTED_MS
        B.write_batch(sessions.withColumn("is_open", is_open), table, SESSIONS, batch_id)

    return _writer(topic, "click_sessions", checkpoint, trigger).foreachBatch(write_batch).start()


def read_click_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Closed sessions, and those still open after the last batch."""
    rows = B.all_rows(spark, table, SESSIONS)
    last = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(~F.col("is_open") | (F.col("batch_id") == F.lit(last))).select(
        "user_id",
        ms_to_timestamp(F.col("start_ms")).alias("session_start"),
        ms_to_timestamp(F.col("end_ms")).alias("session_end"),
        "click_count",
        F.size("ads").cast("long").alias("ad_count"),
    )


# --- orders after clicks ------------------------------------------------------------------

MATCHES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("last_click_ts", T.TimestampType()),
    ]
)
MATCH_KEYS = ["user_id", "session_id", "order_ts", "ad_id"]


def accepted_orders(actions: DataFrame) -> DataFrame:
    """Orders with a readable time, logged on their own day or up to two days later."""
    ms = action_ms()
    logged = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    orders = actions.where(action_type() == ORDER).where(F.datediff(logged, utc_day(ms).cast("date")).between(0, LOGGED_LATE_DAYS))
    return orders.select("user_id", "session_id", ms.alias("order_ms"), ms_to_timestamp(ms).alias("order_ts"))


def last_clicks(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*MATCH_KEYS).agg(F.max("last_click_ts").alias("last_click_ts"))


def start_ad_order_matches(
    topic: DataFrame, actions: DataFrame, table: str, checkpoint: str, within_minutes: int = WITHIN_MINUTES, trigger: dict | None = None
) -> StreamingQuery:
    """Match orders to the ads their user clicked in the ``within_minutes`` before.

    Both streams are joined on user and time slot: a click stands in its own slot,
    an order in its own and the one before, as orders are far fewer.  So a user who
    clicks without end is spread over slots, and an order is compared with few
    clicks.  The watermarks and the time condition let Spark forget clicks and
    orders that nothing can match any more.
    """
    B.start_table(topic.sparkSession, table, MATCHES)
    slot_ms = within_minutes * 60_000
    slot = floor_ms(F.col("order_ms"), slot_ms)
    clicks = (
        accepted_clicks(topic).withWatermark("click_ts", WATERMARK)
        .select("click_ts", "ad_id", F.col("user_id").alias("clicked_by"), floor_ms(F.col("ts_ms"), slot_ms).alias("click_slot"))
    )
    orders = accepted_orders(actions).withWatermark("order_ts", WATERMARK).withColumn("order_slot", F.explode(F.array(slot, slot - slot_ms)))
    before = F.expr(f"click_ts <= order_ts AND click_ts >= order_ts - INTERVAL {int(within_minutes)} MINUTES")
    same_user = (F.col("clicked_by") == F.col("user_id").cast("string")) & (F.col("click_slot") == F.col("order_slot"))
    matches = orders.join(clicks, same_user & before).select(*MATCH_KEYS, F.col("click_ts").alias("last_click_ts"))

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        B.write_batch(last_clicks(rows), table, MATCHES, batch_id)

    return _writer(matches, "ad_order_matches", checkpoint, trigger).foreachBatch(write_batch).start()


def read_ad_order_matches(spark: SparkSession, table: str) -> DataFrame:
    return last_clicks(B.all_rows(spark, table, MATCHES))


# --- expected results as SQL (DuckDB) ---------------------------------------------------

_ACCEPTED = f"SELECT * FROM ({CLICKS}) WHERE epoch_us(arrival_ts) - CAST(ts_ms AS HUGEINT) * 1000 BETWEEN 0 AND {ACCEPTED_MS * 1000}"

RESENT_CLICKS_REMOVED_SQL = f"""
SELECT * EXCLUDE (arrival_ts) FROM ({_ACCEPTED})
QUALIFY row_number() OVER (PARTITION BY ts_ms, area, city, user_id, ad_id ORDER BY arrival_ts, kafka_partition, kafka_offset) = 1
"""

CLICK_SESSIONS_SQL = f"""
SELECT user_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms)) AS session_end,
       count(*) AS click_count, count(DISTINCT ad_id) AS ad_count
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts_ms) AS number
      FROM (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) < {GAP_MINUTES * 60_000} THEN 0 ELSE 1 END AS starts
            FROM ({_ACCEPTED})))
GROUP BY user_id, number
"""

AD_ORDER_MATCHES_SQL = f"""
WITH orders AS (
  SELECT user_id, session_id, {ACTION_MS} AS ms,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS logged
  FROM user_visit_action WHERE {ACTION_TYPE} = 'order'
)
SELECT o.user_id, session_id, epoch_ms(ms) AS order_ts, ad_id, epoch_ms(max(ts_ms)) AS last_click_ts
FROM orders o JOIN ({_ACCEPTED}) c ON c.user_id = CAST(o.user_id AS VARCHAR) AND ms - ts_ms BETWEEN 0 AND {WITHIN_MINUTES * 60_000}
WHERE logged - CAST(epoch_ms(ms) AS DATE) BETWEEN 0 AND {LOGGED_LATE_DAYS}
GROUP BY ALL
"""
