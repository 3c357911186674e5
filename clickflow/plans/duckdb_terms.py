"""SQL fragments for DuckDB shared by the expected-result statements.

They restate the rules of the action log and the ad-click records in plain
SQL, independently of the Spark code, over views named after the tables.
"""

# A character above U+0020 anywhere in the text.
HAS_TEXT = r"coalesce(regexp_matches({c}, '[^\x00-\x20]'), false)"

ACTION_TYPE = (
    "CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click' "
    f"WHEN {HAS_TEXT.format(c='order_category_ids')} THEN 'order' "
    f"WHEN {HAS_TEXT.format(c='pay_category_ids')} THEN 'pay' END"
)

ACTION_MS = (
    "CASE WHEN regexp_full_match(action_time, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) END"
)


def named_ids(click: str, order: str, pay: str) -> str:
    return (
        f"CASE action_type WHEN 'click' THEN [CAST({click} AS VARCHAR)] "
        f"WHEN 'order' THEN list_filter(string_split({order}, ','), lambda x: x <> '') "
        f"WHEN 'pay' THEN list_filter(string_split({pay}, ','), lambda x: x <> '') END"
    )


CATEGORY_NAMINGS = f"""
SELECT {{keep}}, action_type, unnest(ids) AS category_id
FROM (SELECT *, {named_ids('click_category_id', 'order_category_ids', 'pay_category_ids')} AS ids
      FROM (SELECT *, {ACTION_TYPE} AS action_type FROM {{src}}))
WHERE action_type IS NOT NULL
"""

PRODUCT_NAMINGS = f"""
SELECT {{keep}}, action_type, unnest(ids) AS product_id
FROM (SELECT *, {named_ids('click_product_id', 'order_product_ids', 'pay_product_ids')} AS ids
      FROM (SELECT *, {ACTION_TYPE} AS action_type FROM {{src}}))
WHERE action_type IS NOT NULL
"""


def hops(src: str = "user_visit_action", session: str = "session_id") -> str:
    """Rows paired with the next timed row of their session."""
    return f"""
SELECT * FROM (
  SELECT {session}, page_id AS from_page, lead(page_id) OVER w AS to_page,
         action_time AS from_time, lead(action_time) OVER w AS to_time,
         ms, lead(ms) OVER w AS next_ms
  FROM (SELECT *, {ACTION_MS} AS ms FROM {src}) t
  WHERE ms IS NOT NULL
  WINDOW w AS (PARTITION BY {session} ORDER BY ms, page_id)
) WHERE next_ms IS NOT NULL
"""


# Ad-click records: fields and the click test.
AD_FIELDS = "string_split(value, ' ')"
AD_IS_CLICK = (
    f"(value IS NOT NULL AND len({AD_FIELDS}) >= 5 "
    f"AND regexp_full_match({AD_FIELDS}[1], '[0-9]{{1,18}}') "
    f"AND length({AD_FIELDS}[2]) > 0 AND length({AD_FIELDS}[3]) > 0 "
    f"AND length({AD_FIELDS}[4]) > 0 AND length({AD_FIELDS}[5]) > 0)"
)

CLICKS = f"""
SELECT kafka_partition, kafka_offset, arrival_ts,
       CAST(f[1] AS BIGINT) AS ts_ms,
       epoch_ms(CAST(f[1] AS BIGINT)) AS click_ts,
       strftime(epoch_ms(CAST(f[1] AS BIGINT)), '%Y-%m-%d') AS date,
       f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
FROM (SELECT *, {AD_FIELDS} AS f FROM ad_log_lines WHERE {AD_IS_CLICK})
"""
