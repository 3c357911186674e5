"""The mix of sources against targets shared out step by step, on made-up documents."""

from collections import Counter

import pytest

from clickflow.llm import source_mix
from clickflow.llm.source_mix import cyclic_weights, mixed_documents, mixed_sources


@pytest.fixture(scope="module")
def documents(spark):
    """Sources of very different sizes, with odd and repeated texts and columns named like the operator's own."""
    rows = [(i, " \t".join(["word"] * (i * 37 % 90 + 1)), "ab"[i % 4 == 0]) for i in range(400)]
    rows += [(400 + i, "five words in this text", None) for i in range(3)] + [(410, None, "c"), (411, " \n", "c"), (412, "", "d")]
    rows += [(2**60 + 1, "one long text " * 500, "e"), (None, "no id", "b"), (None, "no id", "b"), (5, "same id", "a"), (5, "same id", "a")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, size int, copies string")


def shared_out(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share all words by weight, cut what is above the limit and share that again."""
    targets, full, rest = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while rest > 1e-6:
        open_weight = sum(weights[s] for s in sizes if s not in full)
        for s in sizes.keys() - full:
            targets[s] += rest * weights[s] / open_weight
        full = {s for s in sizes if targets[s] >= most * sizes[s]}
        targets |= {s: float(most * sizes[s]) for s in full}
        rest = sum(sizes.values()) - sum(targets.values())
    return targets


@pytest.mark.parametrize("range_rows", [source_mix.RANGE_ROWS, 5])
def test_sources_meet_their_targets(documents, monkeypatch, range_rows):
    monkeypatch.setattr(source_mix, "RANGE_ROWS", range_rows)
    rows = mixed_sources(documents, cyclic_weights(documents)).collect()
    texts = documents.collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((r["doc_id"], len((r["text"] or "").split())) for r in texts)
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= (3 if r["size"] else 0)
    names = sorted((s for s in sizes if s is not None)) + [None]
    expected = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(names)})
    assert {s: round(t, 6) for s, t in target.items()} == {s: round(t, 6) for s, t in expected.items()}
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)
    assert abs(taken["a"] - target["a"]) <= 5 and abs(taken["b"] - target["b"]) <= 5
    assert abs(taken["e"] - target["e"]) <= sizes["e"] / 2 and abs(taken[None] - target[None]) <= 2.5


def test_runs_agree_and_documents_follow_their_copies(documents):
    weights = cyclic_weights(documents)
    first, again = (Counter(map(tuple, mixed_sources(documents, weights).collect())) for _ in range(2))
    assert first == again
    mix = mixed_documents(documents, weights)
    assert mix.columns == documents.columns
    copies = Counter()
    for (doc_id, source, *_, n), rows in first.items():
        copies[doc_id, source] += n * rows
    assert Counter((r["doc_id"], r["source"]) for r in mix.collect()) == +copies
    other = Counter(map(tuple, mixed_sources(documents, weights, seed=12).collect()))
    assert other != first


def test_long_documents_get_more_copies_only_if_asked(spark):
    rows = [(i, "word " * (10 if i % 2 else 160), "ab"[i >= 800]) for i in range(1600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    for power, ratio in ((0.0, 1.0), (0.25, 2.0)):
        copies = mixed_sources(documents, weights, length_power=power).where("source = 'a'").groupBy("size").avg("copies").collect()
        mean = {r["size"]: r["avg(copies)"] for r in copies}
        assert abs(mean[160] / mean[10] - ratio) < 0.25 * ratio


def test_nothing_to_mix(spark, documents):
    none = documents.limit(0)
    assert mixed_sources(none, cyclic_weights(none)).count() == 0
    blank = documents.where("doc_id in (410, 411, 412)")
    assert {(r["target"], r["copies"]) for r in mixed_sources(blank, cyclic_weights(blank)).collect()} == {(0.0, 0)}
    unknown = spark.createDataFrame([], "source string, weight double")
    assert mixed_documents(documents, unknown).count() == 0
