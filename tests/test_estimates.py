"""Jobs without an exact SQL statement: sketches and the stationary page share."""

import numpy as np

from clickflow.plans import ad_clicks as AC
from clickflow.plans import page_flow as PF
from clickflow.plans import page_rank as PR
from helpers import duck


def _exact(con, sql):
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


def test_daily_ad_reach_within_five_percent(spark, sf_dir):
    exact = _exact(duck(sf_dir), AC.DAILY_AD_REACH_EXACT_SQL)
    got = {(r.date, r.ad_id): r.user_reach for r in AC.approx_daily_ad_reach_job(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _dense_solution(con):
    rows = con.execute(
        f"SELECT from_page, to_page, hop_count FROM ({PF.PAGE_CONVERSION_ALL_PAIRS_SQL})"
    ).fetchall()
    pages = sorted({a for a, _, _ in rows} | {b for _, b, _ in rows})
    idx = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    for a, b, c in rows:
        m[idx[a], idx[b]] += c
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.maximum(out, 1)[:, None], 1.0 / len(pages))
    share = np.linalg.solve(np.eye(len(pages)) - 0.85 * p.T, np.full(len(pages), 0.15 / len(pages)))
    return {pg: share[idx[pg]] for pg in pages}


def test_stationary_share_solves_the_equation(spark, odd_dir):
    want = _dense_solution(duck(odd_dir))
    got = {r.page_id: r.share for r in PR.page_flow_stationary_share_job(spark, odd_dir).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-12
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_shares_of_a_large_page_graph(spark):
    # A made-up graph of 400 pages; every tenth has no way out.
    hops = [(i, (i * step + 1) % 400) for i in range(400) if i % 10 for step in (1, 3, 7)]
    m = np.zeros((400, 400))
    for a, b in hops:
        m[a, b] += 1
    out = m.sum(axis=1, keepdims=True)
    p = np.where(out > 0, m / np.maximum(out, 1), 1 / 400)
    want = np.linalg.solve(np.eye(400) - 0.85 * p.T, np.full(400, 0.15 / 400))
    table = PR.transition_table(spark.createDataFrame(hops, "from_page long, to_page long"))
    got = {r.page_id: r.share for r in PR.stationary_share(table, tol=1e-9).collect()}
    assert len(got) == 400 and max(abs(got[i] - want[i]) for i in got) < 1e-9


def test_reach_of_small_audiences(spark, monkeypatch):
    users = [("d", str(n), f"user {n} {i}") for n in range(1, 51) for i in range(n)]
    monkeypatch.setattr(AC, "clicks", lambda *_: spark.createDataFrame(users, "date string, ad_id string, user_id string"))
    got = {int(r.ad_id): r.user_reach for r in AC.approx_daily_ad_reach_job(spark, "").collect()}
    assert all(abs(got[n] - n) <= 0.05 * n for n in range(1, 51))
