"""Decoding of raw ad-click records.

A record's value is ``ts_ms area city user_id ad_id`` separated by single
spaces.  It is a click when the value is present, has at least five fields,
the first is 1 to 18 ASCII digits and the next four are non-empty.  Fields
are kept exactly as written and fields past the fifth are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.timefmt import ms_to_timestamp, utc_day

_TIME_RE = r"^[0-9]{1,18}\z"

# The whole click test as one pattern: a time of 1 to 18 digits, four
# non-empty fields, then either the end or a space and anything after it.
_CLICK_RE = r"^[0-9]{1,18} [^ ]+ [^ ]+ [^ ]+ [^ ]+(?: [\s\S]*)?\z"

# Reasons a record is not a click, tested in this order.
REASON_NULL = "null"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_TIME = "bad_time"
REASON_EMPTY = "empty_field"


def _fields(value: Column) -> Column:
    return F.split(value, " ")


def _field(value: Column, i: int) -> Column:
    return F.get(_fields(value), i)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_click(value="value") -> Column:
    """True for a record that is a click; false for null values."""
    return F.coalesce(_col(value).rlike(_CLICK_RE), F.lit(False))


def reject_reason(value="value") -> Column:
    """Why a record is not a click, or null when it is one."""
    value = _col(value)
    fields = _fields(value)
    empty_field = F.lit(False)
    for i in range(1, 5):
        empty_field = empty_field | (F.length(F.get(fields, i)) == 0)
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(F.size(fields) < 5, F.lit(REASON_TOO_FEW))
        .when(~F.get(fields, 0).rlike(_TIME_RE), F.lit(REASON_BAD_TIME))
        .when(empty_field, F.lit(REASON_EMPTY))
    )


def click_columns(value="value") -> dict:
    """Typed click fields of a record, meaningful where ``reject_reason`` is null."""
    value = _col(value)
    ts_ms = _field(value, 0).try_cast("long")
    return {
        "ts_ms": ts_ms,
        "click_ts": ms_to_timestamp(ts_ms),
        "date": utc_day(ts_ms),
        "area": _field(value, 1),
        "city": _field(value, 2),
        "user_id": _field(value, 3),
        "ad_id": _field(value, 4),
    }
