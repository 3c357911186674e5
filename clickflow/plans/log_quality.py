"""How many rows of each day's action log are faulty, by kind of fault.

Every fault is counted from sums over the columns it looks at, so only those
sums meet the dimension tables, and a crawler's rows are added up first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import actions as A
from clickflow.functions.timefmt import utc_day
from clickflow.plans.duckdb_terms import ACTION_MS
from clickflow.schemas import ACTION_COLUMNS
from clickflow.sources.tables import read_actions, read_table


def _row_faults() -> dict[str, Column]:
    """Faults that a row shows by itself."""
    category, product = F.col("click_category_id"), F.col("click_product_id")
    logged = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))
    return {
        "bad_time": A.parse_action_ts().isNull(),
        "logged_late": logged > utc_day(A.action_ms()).cast("date"),
        "broken_click": category.isNull() | product.isNull() | ((category == -1) != (product == -1)),
    }


def _unknown(actions: DataFrame, column: str, known: DataFrame, fault: str) -> DataFrame:
    """Rows per day whose ``column`` holds a value that ``known`` lacks."""
    counts = actions.groupBy("date", F.col(column).alias("id")).agg(F.count("*").alias("n"))
    missing = counts.join(known.select(F.col(known.columns[0]).alias("id")).distinct(), "id", "left_anti")
    return missing.select("date", F.lit(fault).alias("fault"), "n")


def fault_counts(actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame) -> DataFrame:
    """date, fault, row_count and its share of the day's rows, for faults that occur.

    A row may have several faults.  Of rows equal in every column all but one
    are 'repeated'; a 'shared_session' has actions of more than one user.

    Whole rows are hardly ever equal, so they are dealt out before they are
    compared: a task that counts them remembers its share, not all it has read.
    """
    faults = _row_faults()
    per_day = actions.groupBy("date").agg(F.count("*").alias("rows"), *(F.count_if(fault).alias(name) for name, fault in faults.items()))
    own = per_day.select("date", F.inline(F.array(*(F.struct(F.lit(name).alias("fault"), F.col(name).alias("n")) for name in faults))))
    copies = actions.repartition(*ACTION_COLUMNS).groupBy(*ACTION_COLUMNS).agg((F.count("*") - 1).alias("n")).select("date", F.lit("repeated").alias("fault"), "n")
    shared = actions.groupBy("session_id").agg((F.min("user_id") != F.max("user_id")).alias("shared")).where("shared")
    per_session = actions.groupBy("date", "session_id").agg(F.count("*").alias("n"))
    in_shared = per_session.join(shared, "session_id", "left_semi").select("date", F.lit("shared_session").alias("fault"), "n")
    clicked = actions.where("click_product_id <> -1")
    found = (
        own.unionByName(copies).unionByName(in_shared)
        .unionByName(_unknown(actions, "city_id", cities, "unknown_city"))
        .unionByName(_unknown(actions, "user_id", users, "unknown_user"))
        .unionByName(_unknown(clicked, "click_product_id", products, "unknown_product"))
        .groupBy("date", "fault").agg(F.sum("n").alias("row_count")).where("row_count > 0")
    )
    return found.join(per_day.select("date", "rows"), "date").select("date", "fault", "row_count", (F.col("row_count") / F.col("rows")).alias("row_share"))


def action_log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in ("user_info", "product_info", "city_info"))
    return fault_counts(read_actions(spark, data_dir), *tables)


ACTION_LOG_QUALITY_SQL = f"""
WITH log AS (
  SELECT *, {ACTION_MS} AS ms,
         CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS logged,
         row_number() OVER (PARTITION BY {', '.join(ACTION_COLUMNS)}) AS copy,
         min(user_id) OVER (PARTITION BY session_id) <> max(user_id) OVER (PARTITION BY session_id) AS shared
  FROM user_visit_action
), faults AS (
  SELECT date, unnest([
    CASE WHEN ms IS NULL THEN 'bad_time' END,
    CASE WHEN logged > CAST(epoch_ms(ms) AS DATE) THEN 'logged_late' END,
    CASE WHEN click_category_id IS NULL OR click_product_id IS NULL OR (click_category_id = -1) <> (click_product_id = -1) THEN 'broken_click' END,
    CASE WHEN city_id NOT IN (SELECT city_id FROM city_info) THEN 'unknown_city' END,
    CASE WHEN user_id NOT IN (SELECT user_id FROM user_info) THEN 'unknown_user' END,
    CASE WHEN click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info) THEN 'unknown_product' END,
    CASE WHEN copy > 1 THEN 'repeated' END,
    CASE WHEN shared THEN 'shared_session' END]) AS fault
  FROM log
)
SELECT date, fault, count(*) AS row_count, count(*) / any_value(n) AS row_share
FROM faults JOIN (SELECT date, count(*) AS n FROM user_visit_action GROUP BY date) USING (date)
WHERE fault IS NOT NULL GROUP BY date, fault
"""
