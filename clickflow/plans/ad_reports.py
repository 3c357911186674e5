"""Reports on ads: clicks with every subtotal, shared audiences, and what an ad is worth."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.operators import ads as AD
from clickflow.operators import sessions as S
from clickflow.plans.duckdb_terms import CLICKS
from clickflow.sources.tables import read_actions, read_ad_log

REPORT_COLUMNS = ["date", "area", "city", "ad_id"]

# 2 ** 16 hashes per audience: exact up to there, then about 0.4% off.
AUDIENCE_BITS = 16

# The chain of click paths is solved on the driver, with one state per ad.
MOST_ADS = 5000


def click_subtotals(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users for every subset of day, area, city and ad; null means "all".

    Clicks are added up per user first.  All sums of a user then go to one task,
    which finds the user's part in all sixteen groupings, so only finished counts
    are exchanged after that.  The number of these tasks is given, as Spark would
    otherwise choose it by the size of the sums and not of the sixteen groupings.
    """
    tasks = int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_user = clicks.groupBy(*REPORT_COLUMNS, "user_id").agg(F.count("*").alias("n")).repartition(tasks, "user_id")
    grouping = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(REPORT_COLUMNS) - 1))).alias("grouping")
    shown = [F.when(F.col("grouping").bitwiseAND(1 << i) == 0, F.col(c)).alias(c) for i, c in enumerate(REPORT_COLUMNS)]
    keys = ["grouping", *REPORT_COLUMNS]
    reached = per_user.select("*", grouping).select("grouping", *shown, "user_id", "n").groupBy(*keys, "user_id").agg(F.sum("n").alias("n"))
    totals = reached.groupBy(*keys).agg(F.sum("n").alias("click_count"), F.count("user_id").alias("user_count"))
    return totals.select(*REPORT_COLUMNS, "click_count", "user_count")


def audience_overlap(clicks: DataFrame, ad_id: str) -> DataFrame:
    """Users that ``ad_id`` shares with each other ad, and users that only one of the two reaches.

    Each audience is a sketch of bounded size that set operations work on; the
    given ad's one goes through the driver.
    """
    audiences = clicks.groupBy("ad_id").agg(F.theta_sketch_agg("user_id", AUDIENCE_BITS).alias("audience"))
    found = audiences.where(F.col("ad_id") == ad_id).first()
    other = F.col("audience")
    nobody = F.lit(0).cast("long")
    if found is None:
        both, only_ad, only_other = nobody, nobody, F.theta_sketch_estimate(other)
    else:
        given = F.lit(found["audience"])
        both = F.theta_sketch_estimate(F.theta_intersection(given, other))
        only_ad = F.theta_sketch_estimate(F.theta_difference(given, other))
        only_other = F.theta_sketch_estimate(F.theta_difference(other, given))
    return audiences.where(F.col("ad_id") != ad_id).select(
        F.lit(ad_id).alias("ad_id"), F.col("ad_id").alias("other_ad_id"),
        both.alias("both_users"), only_ad.alias("only_ad_users"), only_other.alias("only_other_users"),
    )


def path_moves(clicks: DataFrame, orders: DataFrame, slice_ms: int = S.DEFAULT_SLICE_MS) -> DataFrame:
    """How often users go from one ad to the next, to an order or to nothing (from_ad, to_ad, ends, n).

    ``clicks`` hold user_id, ms and ad_id, ``orders`` user_id and ms.  An order
    ends the path of the clicks since the order before.  from_ad is null at the
    start of a path; ends is 'order' or 'none' at its end, where to_ad is null.
    At the same time clicks come first, by ad.
    """
    events = clicks.select("user_id", "ms", F.lit(0).alias("is_order"), "ad_id").unionByName(
        orders.select("user_id", "ms", F.lit(1).alias("is_order"), F.lit(None).cast("string").alias("ad_id"))
    )
    carry = ["is_order", "ad_id"]
    pairs = S.successors(events, ["user_id"], carry, slice_ms, tuple(carry)).where("is_order = 0 or next_is_order = 0")
    within = pairs.select(F.col("ad_id").alias("from_ad"), F.col("next_ad_id").alias("to_ad"), F.when(F.col("next_is_order") == 1, "order").alias("ends"))
    event = F.struct("ms", *carry)
    outer = events.where("ms is not null and user_id is not null").groupBy("user_id").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    no_ad = F.lit(None).cast("string")
    begins = outer.where("first.is_order = 0").select(no_ad.alias("from_ad"), F.col("first.ad_id").alias("to_ad"), no_ad.alias("ends"))
    stops = outer.where("last.is_order = 0").select(F.col("last.ad_id").alias("from_ad"), no_ad.alias("to_ad"), F.lit("none").alias("ends"))
    return within.unionByName(begins).unionByName(stops).groupBy("from_ad", "to_ad", "ends").agg(F.count("*").alias("n"))


def removal_effects(moves: list) -> list[tuple[str, float, float]]:
    """(ad, share of orders lost without it, orders lost) from the counted moves.

    With an ad removed, exactly the walks that meet it are lost.  Their chance
    is that of ever meeting the ad times that of an order from there on, and
    both come from one inverted matrix for all ads.
    """
    ads = sorted({m["from_ad"] for m in moves if m["from_ad"] is not None})
    place = {ad: i for i, ad in enumerate(ads)}
    counts, start, ordered = np.zeros((len(ads), len(ads))), np.zeros(len(ads)), np.zeros(len(ads))
    leaving = np.zeros(len(ads))
    for m in moves:
        if m["from_ad"] is None:
            start[place[m["to_ad"]]] += m["n"]
            continue
        leaving[place[m["from_ad"]]] += m["n"]
        if m["to_ad"] is not None:
            counts[place[m["from_ad"]], place[m["to_ad"]]] += m["n"]
        elif m["ends"] == "order":
            ordered[place[m["from_ad"]]] += m["n"]
    if not ordered.any():
        return [(ad, 0.0, 0.0) for ad in ads]
    visits = np.linalg.inv(np.eye(len(ads)) - counts / leaving[:, None])
    start = start / start.sum()
    met = start @ visits / np.diag(visits)
    order_after = visits @ (ordered / leaving)
    effect = met * order_after / (start @ order_after)
    return [(ad, float(e), float(e * ordered.sum())) for ad, e in zip(ads, effect)]


def click_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_subtotals(AD.decode_clicks(read_ad_log(spark, data_dir), keep=()))


def ad_audience_overlap_job(spark: SparkSession, data_dir: str, ad_id: str = "7") -> DataFrame:
    return audience_overlap(AD.decode_clicks(read_ad_log(spark, data_dir), keep=()), ad_id)


def ad_removal_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share and number of orders lost if an ad were removed from the users' click paths."""
    clicks = AD.decode_clicks(read_ad_log(spark, data_dir), keep=()).withColumnRenamed("ts_ms", "ms")
    orders = read_actions(spark, data_dir).where(A.action_type() == A.ORDER)
    moves = path_moves(clicks, orders.select(F.col("user_id").cast("string").alias("user_id"), A.action_ms().alias("ms"))).checkpoint()
    ads = moves.select("from_ad").distinct().count() - 1
    if ads > MOST_ADS:
        raise ValueError(f"{ads} ads are more than the {MOST_ADS} whose chain the driver can hold")
    return spark.createDataFrame(removal_effects(moves.collect()), "ad_id string, removal_effect double, orders_lost double")


# --- expected results as SQL (DuckDB) ---------------------------------------------------

CLICK_SUBTOTALS_SQL = f"""
SELECT date, area, city, ad_id, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM ({CLICKS}) GROUP BY CUBE (date, area, city, ad_id)
"""

AD_AUDIENCE_OVERLAP_SQL = f"""
WITH reached AS (SELECT DISTINCT ad_id, user_id FROM ({CLICKS})),
given AS (SELECT user_id FROM reached WHERE ad_id = '7')
SELECT '7' AS ad_id, ad_id AS other_ad_id, count(g.user_id) AS both_users,
       (SELECT count(*) FROM given) - count(g.user_id) AS only_ad_users, count(*) - count(g.user_id) AS only_other_users
FROM reached LEFT JOIN given g USING (user_id) WHERE reached.ad_id <> '7' GROUP BY reached.ad_id
"""
