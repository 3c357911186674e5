"""Ordering a session's actions and pairing each with the next one.

A session's timed actions are ordered by action time, ties by page id;
actions whose time cannot be read are left out of the order.  The next
action in that order gives a page hop and the dwell time on the earlier
page.

A window over a whole session would put a crawler session holding a large
share of the log into a single task.  Instead the order is cut into time
slices of ``slice_ms``: one window orders each (session, slice) alone and
gives every action its position and its successor within the slice.  Only
the last action of a slice lacks a successor; it takes the first action of
the session's next non-empty slice, found by a window over the slice heads
(one row per session and slice, so bounded by the session's time span, not
its row count) and a left join on (session, slice), whose big side is
already partitioned by that key.  The result is exact, the input is
shuffled once, and no task sees more than one slice of one session.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.actions import action_ms

DEFAULT_SLICE_MS = 3_600_000


def next_actions(
    actions: DataFrame,
    session_cols: tuple = ("session_id",),
    carry: tuple = ("page_id", "action_time"),
    slice_ms: int = DEFAULT_SLICE_MS,
    ties: tuple = ("page_id",),
) -> DataFrame:
    """Each timed action that has a successor, with the successor's fields.

    Output: ``session_cols``, ``ms``, the ``carry`` columns and ``next_ms``
    plus ``next_<c>`` for every carried column.  ``carry`` must hold
    the columns ``ties`` that order actions of the same time.
    """
    session_cols = list(session_cols)
    carry = list(carry)
    if not set(ties) <= set(carry):
        raise ValueError("carry must include the tie-breakers")

    timed = actions.select(*session_cols, *carry, action_ms().alias("ms"))
    return successors(timed, session_cols, carry, slice_ms, ties)


def successors(timed: DataFrame, session_cols: list[str], carry: list[str], slice_ms: int, ties: tuple) -> DataFrame:
    """``next_actions`` for any rows with a time ``ms``; rows without time or session are left out."""
    timed = timed.where(F.col("ms").isNotNull()).withColumn("_slice", F.floor(F.col("ms") / F.lit(slice_ms))).where(F.col("_slice").isNotNull())
    for c in session_cols:
        timed = timed.where(F.col(c).isNotNull())
    in_slice = Window.partitionBy(*session_cols, "_slice").orderBy("ms", *ties)
    ordered = timed.select(
        *session_cols,
        "_slice",
        "ms",
        *carry,
        F.lag("ms").over(in_slice).alias("_prev_ms"),
        F.lead("ms").over(in_slice).alias("_lead_ms"),
        *[F.lead(c).over(in_slice).alias(f"_lead_{c}") for c in carry],
    )

    # The first action of every slice, handed to the slice before it.  Both
    # uses of ``ordered`` share one shuffle of the input.
    by_slice = Window.partitionBy(*session_cols).orderBy("_slice")
    next_heads = (
        ordered.where(F.col("_prev_ms").isNull())
        .select(*session_cols, "_slice", F.lead(F.struct("ms", *carry)).over(by_slice).alias("_next"))
        .where(F.col("_next").isNotNull())
    )
    paired = ordered.join(next_heads, [*session_cols, "_slice"], "left")
    in_this_slice = F.col("_lead_ms").isNotNull()

    def pick(lead_col: str, head_field: str):
        return F.when(in_this_slice, F.col(lead_col)).otherwise(F.col(f"_next.{head_field}"))

    return paired.select(
        *session_cols,
        "ms",
        *carry,
        pick("_lead_ms", "ms").alias("next_ms"),
        *[pick(f"_lead_{c}", c).alias(f"next_{c}") for c in carry],
    ).where(F.col("next_ms").isNotNull())


def page_lists(actions: DataFrame, longest: int, slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """The pages of every session's timed actions in order, as lists: session_id, before, pages.

    A session of at most ``longest`` actions is one list, without its id.  Others
    have a list per time slice, with the number of actions before it.
    """
    timed = actions.select("session_id", "page_id", action_ms().alias("ms")).where("ms is not null and session_id is not null")
    action = F.struct("ms", "page_id")
    slices = timed.groupBy("session_id", F.floor(F.col("ms") / F.lit(slice_ms)).alias("_slice")).agg(F.sort_array(F.collect_list(action)).alias("_actions"))
    session = Window.partitionBy("session_id")
    earlier = session.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    size = F.size("_actions").cast("long")
    placed = slices.select(
        "session_id", "_slice", F.col("_actions.page_id").alias("pages"),
        F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias("before"), (F.sum(size).over(session) > longest).alias("_long"),
    )
    parts = placed.groupBy("session_id", "_long", F.when(F.col("_long"), F.col("_slice")).alias("_part")).agg(
        F.sort_array(F.collect_list(F.struct("before", "pages"))).alias("_lists")
    )
    return parts.select(
        F.when(F.col("_long"), F.col("session_id")).alias("session_id"), F.col("_lists")[0]["before"].alias("before"), F.flatten("_lists.pages").alias("pages")
    )


def page_hops(actions: DataFrame, session_cols: tuple = ("session_id",), slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Every move to the next action: session, from/to page and both time texts."""
    pairs = next_actions(actions, session_cols, ("page_id", "action_time"), slice_ms)
    return pairs.select(
        *session_cols,
        F.col("page_id").alias("from_page"),
        F.col("next_page_id").alias("to_page"),
        F.col("action_time").alias("from_time"),
        F.col("next_action_time").alias("to_time"),
    )


def page_moves(actions: DataFrame, session_cols: tuple = ("session_id",), slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Session, from page and to page of every move.

    Without time texts both uses of the session order read the same columns,
    so Spark reads and shuffles the log once.
    """
    pairs = next_actions(actions, session_cols, ("page_id",), slice_ms)
    return pairs.select(*session_cols, F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"))


def page_dwells(actions: DataFrame, session_cols: tuple = ("session_id",), slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Session, page and milliseconds to the session's next action; reads and shuffles the log once."""
    pairs = next_actions(actions, session_cols, ("page_id",), slice_ms)
    return pairs.select(*session_cols, "page_id", (F.col("next_ms") - F.col("ms")).alias("dwell_ms"))


def dwell_times(actions: DataFrame, session_cols: tuple = ("session_id",), slice_ms: int = DEFAULT_SLICE_MS) -> DataFrame:
    """Milliseconds from each timed action to the session's next one."""
    pairs = next_actions(actions, session_cols, ("page_id", "action_time"), slice_ms)
    return pairs.select(
        *session_cols,
        "page_id",
        "action_time",
        (F.col("next_ms") - F.col("ms")).alias("dwell_ms"),
    )
