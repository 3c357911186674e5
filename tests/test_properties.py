"""Properties that must hold whatever the data: slicing, ordering and decoding."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions.adlog import is_click, reject_reason
from clickflow.operators import sessions as S
from clickflow.sources.tables import read_actions
from helpers import rows_of


def test_session_slices_do_not_change_hops(spark, odd_dir):
    actions = read_actions(spark, odd_dir)
    hour = rows_of(S.page_hops(actions))
    # One-second slices put nearly every action at a slice edge.
    second = rows_of(S.page_hops(actions, slice_ms=1_000))
    day = rows_of(S.page_hops(actions, slice_ms=86_400_000 * 40))
    assert hour == second == day


def test_input_order_and_partitioning_do_not_change_dwell(spark, odd_dir):
    actions = read_actions(spark, odd_dir)
    shuffled = actions.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert rows_of(S.dwell_times(actions)) == rows_of(S.dwell_times(shuffled))


def _brute_force_reason(value):
    if value is None:
        return "null"
    fields = value.split(" ")
    if len(fields) < 5:
        return "too_few_fields"
    if not re.fullmatch(r"[0-9]{1,18}", fields[0]):
        return "bad_time"
    if any(f == "" for f in fields[1:5]):
        return "empty_field"
    return None


# Lines are made up for the test from a small alphabet that hits every rule.
line = st.one_of(
    st.none(),
    st.text(alphabet="0123456789 ab\t\nÖ_-", max_size=30),
    st.lists(st.text(alphabet="0123456789ab ", max_size=5), min_size=0, max_size=7).map(" ".join),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_decoder_matches_brute_force(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [(r.reason, r.ok) for r in df.select(reject_reason().alias("reason"), is_click().alias("ok")).collect()]
    want = [(_brute_force_reason(v), _brute_force_reason(v) is None) for v in lines]
    assert got == want
