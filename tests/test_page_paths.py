"""Frequent page paths against a depth-first search over whole sessions in plain Python."""

from collections import Counter

import pytest

from clickflow.operators.sessions import page_lists
from clickflow.plans.duckdb_terms import ACTION_MS
from clickflow.plans.page_paths import frequent_page_paths, frequent_page_paths_job
from helpers import duck


def searched(sessions: list[list[int]], share: float, least: int) -> dict[str, int]:
    """Grow each path by every page that enough of the sessions' remainders hold."""
    found = {}

    def grow(path, rests):
        counts = Counter(page for i, start in rests for page in set(sessions[i][start:]))
        for page, n in counts.items():
            if n >= least and n / len(sessions) >= share:
                longer = (*path, page)
                if path:
                    found[">".join(map(str, longer))] = n
                grow(longer, [(i, sessions[i].index(page, start) + 1) for i, start in rests if page in sessions[i][start:]])

    grow((), [(i, 0) for i in range(len(sessions))])
    return found


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_paths_match_a_full_search(spark, folder, request):
    path = request.getfixturevalue(folder)
    sessions = duck(path).execute(
        f"SELECT list(page_id ORDER BY ms, page_id) FROM (SELECT *, {ACTION_MS} AS ms FROM user_visit_action) WHERE ms IS NOT NULL GROUP BY session_id"
    ).fetchall()
    rows = frequent_page_paths_job(spark, path).collect()
    assert {r["path"]: r["session_count"] for r in rows} == searched([s for (s,) in sessions], 0.05, 10)
    assert all(r["page_count"] == r["path"].count(">") + 1 and r["session_share"] == r["session_count"] / len(sessions) for r in rows)


def test_small_chunks_and_empty_log(spark):
    # Made-up sessions with repeated pages; a row without a time has no place in the order.
    pages = {"a": [1, 2, 2, 3, 1, 2], "b": [2, 1, 2, 3], "c": [3, 2, 1], "d": [1, 1, 2, 2, 3, 3]}
    rows = [(s, p, f"2026-03-01 {i:02d}:00:00") for s, listed in pages.items() for i, p in enumerate(listed)] + [("e", 1, None)]
    actions = spark.createDataFrame(rows, "session_id string, page_id long, action_time string")
    found = frequent_page_paths(actions, 0.5, 1, chunk=2)
    assert {r["path"]: r["session_count"] for r in found.collect()} == searched(list(pages.values()), 0.5, 1)
    assert frequent_page_paths(actions.limit(0)).count() == 0


def test_sessions_are_stored_once_as_lists(spark):
    # Made-up sessions: "a" fits in a list, "b" has a list per hour.
    rows = [("a", 2, "2026-03-01 09:00:00"), ("a", 1, "2026-03-01 08:00:00"), ("a", 9, "bad")]
    rows += [("b", p, f"2026-03-01 {h:02d}:00:0{p}") for h in (5, 7) for p in (1, 2)]
    lists = page_lists(spark.createDataFrame(rows, "session_id string, page_id long, action_time string"), 2)
    assert sorted(map(str, lists.collect())) == sorted(
        f"Row(session_id={s!r}, before={n}, pages={p})" for s, n, p in [(None, 0, [1, 2]), ("b", 0, [1, 2]), ("b", 2, [1, 2])]
    )
