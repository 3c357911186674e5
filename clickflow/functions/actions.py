"""Expressions over the user-action log.

A row of the log is one action.  Its kind is decided by the first rule that
matches: a click (a click category id that is neither null nor -1), else an
order (an order category list holding any visible character), else a
payment (likewise for the payment list).  Rows matching none are searches or
plain page views and name no category.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY = "click", "order", "pay"
ACTION_TYPES = (CLICK, ORDER, PAY)

# Action times must be exactly in this layout.
ACTION_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss"
_LAYOUT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def has_text(c: Column) -> Column:
    """True when ``c`` holds a character above U+0020; false for null."""
    return F.coalesce(c.rlike(r"[^\x00-\x20]"), F.lit(False))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(click_category_id="click_category_id") -> Column:
    c = _col(click_category_id)
    return c.isNotNull() & (c != F.lit(-1))


def action_type() -> Column:
    """'click', 'order', 'pay' or null; click beats order, order beats pay."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(has_text(F.col("order_category_ids")), F.lit(ORDER))
        .when(has_text(F.col("pay_category_ids")), F.lit(PAY))
    )


def parse_action_ts(c="action_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC timestamp.

    Null when the text is null, in any other layout, or not a real calendar
    time (month 13, February 30, hour 24, second 60 ...).  The layout is
    checked by pattern; the text is then cast with an explicit UTC zone
    designator, so the session time zone and its daylight-saving gaps play
    no part.
    """
    c = _col(c)
    return F.when(c.rlike(_LAYOUT_RE), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def action_ms(c="action_time") -> Column:
    """Epoch milliseconds of a valid action time, else null."""
    return F.unix_millis(parse_action_ts(c))


def list_items(c: Column) -> Column:
    """Items of a comma list, empty items dropped, others kept as written."""
    return F.filter(F.split(c, ","), lambda x: x != F.lit(""))


def named_ids(kind: Column, click_id: Column, order_ids: Column, pay_ids: Column) -> Column:
    """Array of the ids a row names given its kind.

    A click names its single click id as decimal text; an order or a payment
    names every item of its list.  Lists of a kind that did not win are not
    read, so the payment list of an order row plays no part.
    """
    return (
        F.when(kind == F.lit(CLICK), F.array(click_id.cast("string")))
        .when(kind == F.lit(ORDER), list_items(order_ids))
        .when(kind == F.lit(PAY), list_items(pay_ids))
    )


def in_date_range(start_date=None, end_date=None) -> Column:
    """Inclusive day range on the ``date`` text; a null or blank bound is open.

    Written as plain comparisons so that Spark pushes them into the scan.
    """
    cond = F.lit(True)
    if start_date is not None and str(start_date).strip():
        cond = cond & (F.col("date") >= F.lit(str(start_date)))
    if end_date is not None and str(end_date).strip():
        cond = cond & (F.col("date") <= F.lit(str(end_date)))
    return cond
