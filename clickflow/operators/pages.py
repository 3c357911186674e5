"""Page views, hop counts, conversion rates and dwell means.

The views of a page count every action on it, whether its time is readable
or not; hops come from the session order of ``sessions.next_actions``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FUNNEL = (1, 2, 3, 4, 5, 6, 7)


def funnel_steps(funnel) -> list[tuple[int, int]]:
    """Consecutive pairs of a page list; a pair listed twice counts once."""
    pages = [int(p) for p in funnel]
    steps = []
    for a, b in zip(pages, pages[1:]):
        if (a, b) not in steps:
            steps.append((a, b))
    return steps


def is_step(steps, from_col: str = "from_page", to_col: str = "to_page") -> Column:
    """True for a (from, to) pair that is one of ``steps``.

    The step list is a parameter of bounded size, so it becomes a literal
    predicate rather than a join.
    """
    if not steps:
        return F.lit(False)
    return reduce(
        lambda acc, s: acc | ((F.col(from_col) == F.lit(s[0])) & (F.col(to_col) == F.lit(s[1]))),
        steps,
        F.lit(False),
    )


def page_view_counts(actions: DataFrame, by: tuple = (), pages=None) -> DataFrame:
    """Actions per page (and ``by`` columns), of any kind, column ``view_count``."""
    if pages is not None:
        actions = actions.where(F.col("page_id").isin([int(p) for p in pages]))
    return actions.groupBy(*by, "page_id").agg(F.count(F.lit(1)).alias("view_count"))


def hop_counts(hops: DataFrame, by: tuple = ()) -> DataFrame:
    return hops.groupBy(*by, "from_page", "to_page").agg(F.count(F.lit(1)).alias("hop_count"))


def conversion_rates(hop_counts_df: DataFrame, views: DataFrame, by: tuple = ()) -> DataFrame:
    """Hop counts divided by the views of the source page.

    Every hop starts at an action on its source page, so the view count is
    at least the hop count and the inner join loses nothing.  The view table
    has one row per page and day at most, so adaptive execution broadcasts it
    once its real size is known.
    """
    v = views.withColumnRenamed("page_id", "from_page")
    return hop_counts_df.join(v, [*by, "from_page"]).select(
        *by,
        "from_page",
        "to_page",
        "hop_count",
        "view_count",
        (F.col("hop_count") / F.col("view_count")).alias("rate"),
    )


def mean_dwell(dwells: DataFrame, by: tuple = ()) -> DataFrame:
    """Integer mean dwell per page: sum of samples div their number."""
    return dwells.groupBy(*by, "page_id").agg(
        F.expr("sum(dwell_ms) div count(dwell_ms)").alias("avg_dwell_ms")
    )
