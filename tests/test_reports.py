"""Session and ad reports: SQL on the whole tables, and brute force where SQL cannot state the rule."""

import numpy as np
import pytest

from clickflow.plans import ad_reports as AR
from clickflow.plans import session_reports as SR
from clickflow.plans.duckdb_terms import ACTION_MS, ACTION_TYPE, CLICKS
from clickflow.plans.log_quality import action_log_quality_report_job
from helpers import assert_same, duck

CASES = {
    "peak_open_sessions": (SR.peak_open_sessions_job, SR.PEAK_OPEN_SESSIONS_SQL),
    "click_subtotals": (AR.click_subtotals_job, AR.CLICK_SUBTOTALS_SQL),
    "ad_audience_overlap": (AR.ad_audience_overlap_job, AR.AD_AUDIENCE_OVERLAP_SQL),
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder, request):
    job, sql = CASES[name]
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), duck(path), sql)


def test_large_audiences_are_close(spark):
    users = spark.range(300_000).selectExpr("cast(id as string) user_id", "explode(filter(array('7', if(id % 3 = 0, '8', null)), a -> a is not null)) ad_id")
    extra = spark.range(300_000, 400_000).selectExpr("cast(id as string) user_id", "'8' ad_id")
    row = AR.audience_overlap(users.unionByName(extra), "7").first()
    exact = {"both_users": 100_000, "only_ad_users": 200_000, "only_other_users": 100_000}
    assert all(abs(row[name] - n) < 0.03 * 400_000 for name, n in exact.items())
    assert AR.audience_overlap(extra, "7").first()["only_other_users"] > 90_000


def test_sessions_open_over_midnight(spark):
    # Made-up sessions: a spans three days, b and c are open for one second each, in the same second.
    rows = [("a", "2026-03-01 23:00:00"), ("a", "2026-03-03 01:00:00"), ("b", "2026-03-01 23:30:00"), ("c", "2026-03-01 23:30:00"), ("d", "bad")]
    got = SR.peak_open_sessions(spark.createDataFrame(rows, "session_id string, action_time string"))
    found = sorted((r["date"], r["peak_sessions"], str(r["peak_ts"])[:19]) for r in got.collect())
    assert found == [("2026-03-01", 3, "2026-03-01 23:30:00"), ("2026-03-03", 1, "2026-03-03 00:00:00")]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_dwell_quantiles_are_close_in_rank(spark, folder, request):
    path = request.getfixturevalue(folder)
    samples = duck(path).execute(
        f"""SELECT date, page_id, next_ms - ms AS dwell FROM (
              SELECT date, page_id, ms, lead(ms) OVER (PARTITION BY session_id ORDER BY ms, page_id, date) AS next_ms
              FROM (SELECT *, {ACTION_MS} AS ms FROM user_visit_action) WHERE ms IS NOT NULL) WHERE next_ms IS NOT NULL"""
    ).df()
    rows = SR.dwell_time_quantiles_job(spark, path).collect()
    expected = 0
    for first, last in SR.DATE_RANGES:
        pages = samples[(samples.date >= first) & (samples.date <= last)].groupby("page_id").dwell.apply(np.array)
        expected += len(pages)
        for r in (r for r in rows if (r["start_date"], r["end_date"]) == (first, last)):
            own = pages[r["page_id"]]
            assert r["sample_count"] == len(own)
            for q, value in ((0.5, r["median_ms"]), (0.95, r["p95_ms"])):
                assert value in own and (own <= value).mean() >= q - 0.01 and (own >= value).mean() >= 1 - q - 0.01
    assert len(rows) == expected


def order_chance(moves, removed=None):
    """Chance that a walk from the start ends in an order, with every move to ``removed`` ending in nothing."""
    names = [None, *sorted({m["from_ad"] for m in moves} - {None})]
    a, b = np.eye(len(names)), np.zeros(len(names))
    for i, name in enumerate(names):
        out = [m for m in moves if m["from_ad"] == name]
        for m in out:
            share = m["n"] / sum(o["n"] for o in out)
            if m["ends"] == "order":
                b[i] += share
            elif m["to_ad"] is not None and m["to_ad"] != removed:
                a[i, names.index(m["to_ad"])] -= share
    return np.linalg.solve(a, b)[0]


@pytest.mark.parametrize("slice_ms", [3_600_000, 7_000])
def test_removal_effects_match_solving_without_each_ad(spark, slice_ms):
    random = np.random.default_rng(5)
    clicks = [(f"u{random.integers(12)}", int(random.integers(40)) * 1000, str(random.integers(6))) for _ in range(150)]
    orders = [(f"u{random.integers(14)}", int(random.integers(40)) * 1000) for _ in range(30)]
    moves = AR.path_moves(
        spark.createDataFrame(clicks, "user_id string, ms long, ad_id string"), spark.createDataFrame(orders, "user_id string, ms long"), slice_ms
    ).collect()
    walked = {}
    for user in {c[0] for c in clicks}:
        path = [None]
        events = sorted([(ms, 0, ad) for u, ms, ad in clicks if u == user] + [(ms, 1, "") for u, ms in orders if u == user])
        for _, is_order, ad in [*events, (None, 2, "")]:
            if is_order and len(path) > 1:
                steps = [*zip(path, path[1:], [None] * len(path)), (path[-1], None, "order" if is_order == 1 else "none")]
                for step in steps:
                    walked[step] = walked.get(step, 0) + 1
                path = [None]
            elif not is_order:
                path.append(ad)
    assert {(m["from_ad"], m["to_ad"], m["ends"]): m["n"] for m in moves} == walked
    chance, paths = order_chance(moves), sum(m["n"] for m in moves if m["ends"] == "order")
    for ad, effect, lost in AR.removal_effects(moves):
        assert abs(effect - (1 - order_chance(moves, ad) / chance)) < 1e-9 and abs(lost - effect * paths) < 1e-9


def test_removal_effect_names_every_clicked_ad(spark, odd_dir):
    rows = AR.ad_removal_effect_job(spark, odd_dir).collect()
    con = duck(odd_dir)
    assert {r["ad_id"] for r in rows} == {a for (a,) in con.execute(f"SELECT DISTINCT ad_id FROM ({CLICKS})").fetchall()}
    assert all(0 <= r["removal_effect"] <= 1 + 1e-9 for r in rows) and any(r["orders_lost"] > 0 for r in rows)
    assert con.execute(f"SELECT count(*) FROM user_visit_action WHERE {ACTION_TYPE} = 'order'").fetchone()[0] > 0


def test_subtotals_exchange_counts_and_not_sixteen_copies_of_the_clicks(spark, sf_dir):
    plan = AR.click_subtotals_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Generate explode", 1)
    assert above.count("Exchange") == 1 and "Exchange hashpartitioning(user_id" in below


def test_whole_rows_are_dealt_out_before_they_are_compared(spark, sf_dir):
    plan = action_log_quality_report_job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if "pay_product_ids" in line and ("HashAggregate" in line or "Exchange" in line)]
    assert ["Exchange" in line for line in whole] == [False] * (len(whole) - 1) + [True]
