"""Page flow over sessions: hops, conversion rates, dwell times and summaries.

All jobs order each session's timed actions (``operators.sessions``) and
pair every action with the next one.  The ``_by_date`` variants cut sessions
at the boundaries of the logged day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.actions import action_ms, in_date_range
from clickflow.operators import categories as C
from clickflow.operators import pages as P
from clickflow.operators import sessions as S
from clickflow.plans.duckdb_terms import ACTION_MS, ACTION_TYPE, hops
from clickflow.sinks.tables import write_lines
from clickflow.sources.tables import read_actions
from clickflow.workspace import run_dir


def _actions(spark, data_dir, start_date=None, end_date=None) -> DataFrame:
    return read_actions(spark, data_dir).where(in_date_range(start_date, end_date))


# --- building blocks -------------------------------------------------------------


def page_conversion(actions: DataFrame, funnel=P.DEFAULT_FUNNEL, by: tuple = ()) -> DataFrame:
    """Single-hop conversion rate of every step of ``funnel`` that has a hop."""
    steps = P.funnel_steps(funnel)
    session_cols = (*by, "session_id")
    step_hops = S.page_moves(actions, session_cols).where(P.is_step(steps))
    views = P.page_view_counts(actions, by, pages=sorted({a for a, _ in steps}))
    return P.conversion_rates(P.hop_counts(step_hops, by), views, by)


def all_pairs_conversion(actions: DataFrame) -> DataFrame:
    """Conversion rate of every observed page-to-page hop."""
    hop_counts = P.hop_counts(S.page_moves(actions))
    return P.conversion_rates(hop_counts, P.page_view_counts(actions))


def report_lines(rates: DataFrame) -> DataFrame:
    """``<from>-<to> = <rate>`` with the rate rounded half-up to 6 decimals.

    The rate is rounded as an exact decimal quotient of the two counts, so a
    value ending in 5 at the seventh decimal always rounds up.
    """
    exact = F.col("hop_count").cast("decimal(20,0)") / F.col("view_count").cast("decimal(20,0)")
    rate = F.round(exact, 6).cast("decimal(38,6)").cast("string")
    return rates.select(
        F.concat(
            F.col("from_page").cast("string"), F.lit("-"), F.col("to_page").cast("string"),
            F.lit(" = "), rate,
        ).alias("line")
    )


# --- jobs ------------------------------------------------------------------------


def page_view_counts_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Actions on each page, of any kind."""
    return P.page_view_counts(_actions(spark, data_dir, start_date, end_date))


def session_page_hops_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Every page-to-page move within a session, with both action times."""
    return S.page_hops(_actions(spark, data_dir, start_date, end_date))


def session_dwell_times_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Milliseconds from each action to the session's next one."""
    return S.dwell_times(_actions(spark, data_dir, start_date, end_date))


def funnel_step_hops_job(spark: SparkSession, data_dir: str, funnel=P.DEFAULT_FUNNEL) -> DataFrame:
    """The hops that are a step of the funnel."""
    return S.page_hops(_actions(spark, data_dir)).where(P.is_step(P.funnel_steps(funnel)))


def page_conversion_job(
    spark: SparkSession, data_dir: str, funnel=P.DEFAULT_FUNNEL, start_date=None, end_date=None
) -> DataFrame:
    """Conversion rate of each consecutive step of the page funnel."""
    return page_conversion(_actions(spark, data_dir, start_date, end_date), funnel)


def page_conversion_all_pairs_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Conversion rate of every observed hop: the full transition table."""
    return all_pairs_conversion(_actions(spark, data_dir, start_date, end_date))


def page_conversion_by_date_job(spark: SparkSession, data_dir: str, funnel=P.DEFAULT_FUNNEL) -> DataFrame:
    """Funnel conversion rates of each logged day, sessions cut at day boundaries."""
    return page_conversion(_actions(spark, data_dir), funnel, by=("date",))


def page_avg_dwell_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Truncated mean dwell in milliseconds per page."""
    return P.mean_dwell(S.page_dwells(_actions(spark, data_dir, start_date, end_date)))


def page_avg_dwell_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean dwell per logged day and page, sessions cut at day boundaries."""
    dwells = S.page_dwells(_actions(spark, data_dir), ("date", "session_id"))
    return P.mean_dwell(dwells, by=("date",))


def session_action_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: actions of each kind and total dwell time.

    Both halves are aggregates keyed by session with partial aggregation, so
    the crawler session is summed in every map task before the join.
    """
    actions = read_actions(spark, data_dir)
    kinds = C.classify_actions(actions).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        *[
            F.count_if(F.col("action_type") == F.lit(t)).cast("long").alias(f"{t}_count")
            for t in ("click", "order", "pay")
        ],
    )
    dwell = S.page_dwells(actions).groupBy("session_id").agg(F.sum("dwell_ms").alias("dwell_ms_total"))
    return kinds.join(dwell, "session_id", "left").select(
        "session_id", "action_count", "click_count", "order_count", "pay_count",
        F.coalesce(F.col("dwell_ms_total"), F.lit(0)).cast("long").alias("dwell_ms_total"),
    )


def page_exit_rates(actions: DataFrame) -> DataFrame:
    """Sessions ending on each page, and that count over the page's views.

    A session's exit page is the page of the last action in its order
    (actions with an unreadable time are left out of the order but count as
    views).  The last action is a max per session, aggregated map-side, so
    a crawler session is reduced in every task before the shuffle.
    """
    last = (
        actions.select("session_id", "page_id", action_ms().alias("ms"))
        .where(F.col("ms").isNotNull())
        .groupBy("session_id")
        .agg(F.max(F.struct("ms", "page_id")).alias("_last"))
    )
    exits = last.groupBy(F.col("_last.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("exit_count"))
    views = P.page_view_counts(actions)
    return exits.join(views, "page_id").select(
        "page_id", "exit_count", "view_count", (F.col("exit_count") / F.col("view_count")).alias("exit_rate")
    )


def page_exit_rates_job(spark: SparkSession, data_dir: str, start_date=None, end_date=None) -> DataFrame:
    """Exit count and exit rate of every page that ends a session."""
    return page_exit_rates(_actions(spark, data_dir, start_date, end_date))


def conversion_report_lines_job(
    spark: SparkSession, data_dir: str, output: str | None = None, funnel=P.DEFAULT_FUNNEL
) -> DataFrame:
    """Render funnel conversion rates as text lines into a new folder; return the lines."""
    lines = report_lines(page_conversion(_actions(spark, data_dir), funnel))
    return write_lines(lines, output or run_dir(spark, "conversion_report"))


# --- expected results as SQL (DuckDB) ---------------------------------------------

_FUNNEL_STEPS = "(from_page, to_page) IN ((1,2),(2,3),(3,4),(4,5),(5,6),(6,7))"

SESSION_PAGE_HOPS_SQL = f"SELECT session_id, from_page, to_page, from_time, to_time FROM ({hops()})"

SESSION_DWELL_TIMES_SQL = f"""
SELECT session_id, from_page AS page_id, from_time AS action_time, next_ms - ms AS dwell_ms
FROM ({hops()})
"""

FUNNEL_STEP_HOPS_SQL = f"{SESSION_PAGE_HOPS_SQL} WHERE {_FUNNEL_STEPS}"

PAGE_VIEW_COUNTS_SQL = """
SELECT page_id, CAST(count(*) AS BIGINT) AS view_count FROM user_visit_action GROUP BY 1
"""

PAGE_CONVERSION_ALL_PAIRS_SQL = f"""
SELECT h.from_page, h.to_page, h.hop_count, v.view_count,
       CAST(h.hop_count AS DOUBLE) / v.view_count AS rate
FROM (SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS hop_count FROM ({hops()}) GROUP BY 1, 2) h
JOIN ({PAGE_VIEW_COUNTS_SQL}) v ON v.page_id = h.from_page
"""

PAGE_CONVERSION_SQL = f"SELECT * FROM ({PAGE_CONVERSION_ALL_PAIRS_SQL}) WHERE {_FUNNEL_STEPS}"

PAGE_CONVERSION_BY_DATE_SQL = f"""
SELECT h.date, h.from_page, h.to_page, h.hop_count, v.view_count,
       CAST(h.hop_count AS DOUBLE) / v.view_count AS rate
FROM (SELECT date, from_page, to_page, CAST(count(*) AS BIGINT) AS hop_count
      FROM ({hops(session="date, session_id")}) WHERE {_FUNNEL_STEPS} GROUP BY 1, 2, 3) h
JOIN (SELECT date, page_id, count(*) AS view_count FROM user_visit_action GROUP BY 1, 2) v
  ON v.date = h.date AND v.page_id = h.from_page
"""

PAGE_AVG_DWELL_SQL = f"""
SELECT from_page AS page_id, CAST(sum(next_ms - ms) // count(*) AS BIGINT) AS avg_dwell_ms
FROM ({hops()}) GROUP BY 1
"""

PAGE_AVG_DWELL_BY_DATE_SQL = f"""
SELECT date, from_page AS page_id, CAST(sum(next_ms - ms) // count(*) AS BIGINT) AS avg_dwell_ms
FROM ({hops(session="date, session_id")}) GROUP BY 1, 2
"""

SESSION_ACTION_SUMMARY_SQL = f"""
SELECT k.session_id, k.action_count, k.click_count, k.order_count, k.pay_count,
       CAST(coalesce(d.dwell, 0) AS BIGINT) AS dwell_ms_total
FROM (SELECT session_id, CAST(count(*) AS BIGINT) AS action_count,
             CAST(count(*) FILTER (WHERE t = 'click') AS BIGINT) AS click_count,
             CAST(count(*) FILTER (WHERE t = 'order') AS BIGINT) AS order_count,
             CAST(count(*) FILTER (WHERE t = 'pay') AS BIGINT) AS pay_count
      FROM (SELECT session_id, {ACTION_TYPE} AS t FROM user_visit_action) GROUP BY 1) k
LEFT JOIN (SELECT session_id, sum(next_ms - ms) AS dwell FROM ({hops()}) GROUP BY 1) d
  ON d.session_id = k.session_id
"""

# The rate in millionths, rounded half-up in integer arithmetic.
CONVERSION_REPORT_LINES_SQL = f"""
SELECT printf('%d-%d = %d.%06d', from_page, to_page, r // 1000000, r % 1000000) AS line
FROM (SELECT from_page, to_page,
             (CAST(hop_count AS HUGEINT) * 2000000 + view_count) // (2 * view_count) AS r
      FROM ({PAGE_CONVERSION_SQL}))
"""

PAGE_EXIT_RATES_SQL = f"""
SELECT e.page_id, e.exit_count, v.view_count, CAST(e.exit_count AS DOUBLE) / v.view_count AS exit_rate
FROM (SELECT page_id, CAST(count(*) AS BIGINT) AS exit_count
      FROM (SELECT page_id, row_number() OVER (PARTITION BY session_id ORDER BY ms DESC, page_id DESC) AS k
            FROM (SELECT session_id, page_id, {ACTION_MS} AS ms FROM user_visit_action) WHERE ms IS NOT NULL)
      WHERE k = 1 GROUP BY 1) e
JOIN ({PAGE_VIEW_COUNTS_SQL}) v ON v.page_id = e.page_id
"""
