"""Time-zone independent conversions between epoch milliseconds and UTC text.

Spark's ``date_format`` renders in the session time zone.  The jobs promise
UTC days and labels whatever the session zone is, so days are derived from
the epoch day number and labels are assembled from arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Largest epoch millisecond Spark can hold as a timestamp (9999-12-31 23:59:59.999).
MAX_TIMESTAMP_MS = 253_402_300_799_999


def _in_range(ms: Column) -> Column:
    return (ms >= 0) & (ms <= F.lit(MAX_TIMESTAMP_MS))


def ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; null when out of Spark's range."""
    return F.when(_in_range(ms), F.timestamp_millis(ms))


def utc_day(ms: Column) -> Column:
    """UTC day of epoch milliseconds as ``yyyy-MM-dd`` text."""
    day = F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    return F.when(_in_range(ms), day.cast("string"))


def utc_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    sec_of_day = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / 1000).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.when(
        _in_range(ms),
        F.concat(
            utc_day(ms),
            F.lit(" "),
            two(F.floor(sec_of_day / 3600)),
            F.lit(":"),
            two(F.floor(F.pmod(sec_of_day, F.lit(3600)) / 60)),
            F.lit(":"),
            two(F.pmod(sec_of_day, F.lit(60))),
        ),
    )


def floor_ms(ms: Column, step_ms: int) -> Column:
    """Start of the ``step_ms`` bucket holding ``ms``: ``ms - ms mod step``."""
    return ms - F.pmod(ms, F.lit(step_ms))
