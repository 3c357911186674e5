"""Declared schemas of the inputs and outputs.

Tables are bound to these schemas by column name (never by position), so a
file with extra or reordered columns still loads, and a missing column fails
loudly instead of shifting values.
"""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

BLACKLIST_SEED = T.StructType([T.StructField("user_id", T.StringType())])

# One record of the ad-click topic as delivered: the raw line plus its
# position in the topic and the time it reached the topic.
AD_LOG_LINES = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# A decoded click.
AD_CLICKS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("click_ts", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ad_id", T.StringType()),
    ]
)

TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_info": CITY_INFO,
    "blacklist_seed": BLACKLIST_SEED,
    "ad_log_lines": AD_LOG_LINES,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]
CLICK_COLUMNS = [f.name for f in AD_CLICKS.fields]
