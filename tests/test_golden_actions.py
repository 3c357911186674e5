"""Hand-worked cases for the action-log jobs.

The nine actions below are made up for the test; each row exercises one rule
(click beats order, order beats pay, repeated ids, blank and trailing-comma
lists, a detour 1 -> 9 -> 2, a session across midnight, a search row, a
one-action session).  Expected results were worked out by hand.
"""

import pytest

from clickflow.operators import pages as P
from clickflow.operators import sessions as S
from clickflow.plans import page_flow as PF

COLUMNS = (
    "date string, user_id long, session_id string, page_id long, action_time string, search_keyword string, "
    "click_category_id long, click_product_id long, order_category_ids string, order_product_ids string, "
    "pay_category_ids string, pay_product_ids string, city_id long"
)

ROWS = [
    ("s1", "2018-01-01 10:00:00", 1, 1, None, None),
    ("s1", "2018-01-01 10:00:10", 2, 1, "9", None),
    ("s1", "2018-01-01 10:00:30", 3, -1, "1,2,2", "9"),
    ("s2", "2018-01-01 11:00:00", 1, 2, None, None),
    ("s2", "2018-01-01 11:00:05", 9, -1, " ", "2,3,"),
    ("s2", "2018-01-01 11:00:06", 2, 2, None, None),
    ("s3", "2018-01-01 23:59:58", 1, 1, None, None),
    ("s3", "2018-01-02 00:00:03", 2, -1, None, None),
    ("s4", "2018-01-02 09:00:00", 1, 10, None, None),
]


@pytest.fixture(scope="module")
def actions(spark):
    rows = [
        (t[:10], 1, s, page, t, None, cat, cat, order, order, pay, pay, 1)
        for s, t, page, cat, order, pay in ROWS
    ]
    return spark.createDataFrame(rows, COLUMNS)


def _tuples(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_page_conversion(actions):
    got = PF.page_conversion(actions, funnel=(1, 2, 3, 4))
    assert _tuples(got, ["from_page", "to_page", "hop_count", "view_count", "rate"]) == [
        (1, 2, 2, 4, 2 / 4), (2, 3, 1, 3, 1 / 3)
    ]


def test_page_conversion_after_date_filter(actions):
    got = PF.page_conversion(actions.where("date <= '2018-01-01'"), funnel=(1, 2, 3, 4))
    assert _tuples(got, ["from_page", "to_page", "hop_count", "view_count", "rate"]) == [
        (1, 2, 1, 3, 1 / 3), (2, 3, 1, 2, 1 / 2)
    ]


def test_page_avg_dwell(actions):
    assert _tuples(P.mean_dwell(S.dwell_times(actions)), ["page_id", "avg_dwell_ms"]) == [
        (1, 6666), (2, 20000), (9, 1000)
    ]
    cut = actions.where("date <= '2018-01-01'")
    assert _tuples(P.mean_dwell(S.dwell_times(cut)), ["page_id", "avg_dwell_ms"]) == [
        (1, 7500), (2, 20000), (9, 1000)
    ]
