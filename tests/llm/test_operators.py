"""Operators against brute force and exact round trips, on small rows with odd cases."""

import collections
import hashlib
import itertools
import os
import re
import time
import zlib

import duckdb
import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from clickflow.llm import byte_bpe, exact_dedup, line_quality, near_dedup, packing, page_text, remembered, substring_dedup

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(frame):
    return sorted((tuple(row) for row in frame.collect()), key=lambda row: (row[0] is None, row[0] or 0, str(row)))


def test_exact_groups_match_sql(spark, rows):
    documents = rows.select("doc_id", "text").toPandas()
    documents["doc_id"] = documents["doc_id"].astype("Int64")
    expected = duckdb.connect().execute(exact_dedup.EXACT_GROUPS_SQL).fetchall()
    got = exact_dedup.exact_groups(rows).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    for share in (exact_dedup.HOT_SHARE, 0.9):
        got = exact_dedup.exact_groups(rows, share).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        assert by_id(got) == sorted(map(tuple, expected), key=lambda row: (row[0] is None, row[0] or 0, str(row)))


def test_exact_copies_leave_one_row_each(rows):
    left = exact_dedup.drop_exact_copies(rows)
    assert left.columns == rows.columns
    assert sorted(row["doc_id"] for row in left.collect()) == [1, 2, 3, 5, 7, 8, 9, 10, 11]


def test_near_duplicates_join_one_class(rows):
    classes = {row["doc_id"]: row["class_id"] for row in near_dedup.near_duplicate_classes(rows).collect()}
    assert {i for i, c in classes.items() if c == 1} == {1, 2, 3, 4, 10}
    assert all(classes[i] == i for i in (5, 6, 7, 8, 9, 11)) and classes[None] is None


@pytest.mark.parametrize("limit", [substring_dedup.ANCHOR_LIMIT, 10])
def test_repeated_passages_match_brute_force(rows, monkeypatch, limit):
    monkeypatch.setattr(substring_dedup, "ANCHOR_LIMIT", limit)
    # Made-up passage that a later text holds three times within a longer paragraph.
    passage = " ".join(f"passage{i}" for i in range(70))
    paragraph = " ".join([*(f"before{i}" for i in range(60)), passage, *(f"after{i}" for i in range(60))])
    repeats = [(20, passage), (21, f"{paragraph} {paragraph} between {paragraph}"), (22, paragraph)]
    # Made-up notice that many texts hold, each within words of its own; two texts share the last id.
    notice = " ".join(f"notice{i}" for i in range(60))
    repeats += [(min(i, 68), " ".join([*(f"a{i}x{j}" for j in range(i)), notice, *(f"b{i // 2}x{j}" for j in range(70))])) for i in range(30, 70)]
    repeats += [(70 + i, "again and " * (40 + i)) for i in range(5)]
    rows = rows.select("doc_id", "text").unionByName(rows.sparkSession.createDataFrame(repeats, "doc_id long, text string"))
    texts = [(row["doc_id"], WORDS.findall(row["text"] or "")) for row in rows.collect()]
    first = {}
    for i, words in sorted((t for t in texts if t[0] is not None), key=lambda t: t[0]):
        for j in range(len(words) - 49):
            first.setdefault(tuple(words[j : j + 50]), i)
    expected = []
    for i, words in texts:
        kept = [True] * len(words)
        for j in range(len(words) - 49):
            if i is not None and first[tuple(words[j : j + 50])] < i:
                kept[j : j + 50] = [False] * 50
        left = " ".join(w for w, k in zip(words, kept) if k)
        expected.append((i, len(words), kept.count(False), hashlib.sha256(left.encode()).hexdigest(), left))
    assert by_id(substring_dedup.without_repeated_passages(rows)) == sorted(
        expected, key=lambda row: (row[0] is None, row[0] or 0, str(row))
    )


def test_line_counts_and_boilerplate(spark):
    shared = "Subscribe to our letter"
    lines = [(i, "\n".join([shared, *(f"own line {i} {j} with words" for j in range(5))]), "h") for i in range(6)]
    lines += [(10, "\n".join([shared, "short rest"] + [shared] * 4), "h"), (11, None, None), (12, "same eight words stand here twice in row " * 4, "g")]
    documents = spark.createDataFrame(lines, "doc_id long, text string, source string")
    result = {row["doc_id"]: row for row in line_quality.line_quality(documents, line_documents=3).collect()}
    assert all(result[i]["kept"] and result[i]["n_boilerplate_words"] == 4 for i in range(6))
    assert result[10]["n_dup_lines"] == 4 and not result[10]["kept"]
    assert result[11]["n_words"] == 0 and result[11]["base_failed"]
    assert result[12]["n_repeat_words"] == result[12]["n_words"] == 32 and result[12]["base_failed"]


def test_word_and_line_counts_match_brute_force(spark, rows):
    """Made-up texts of few different words and lines, so that windows and lines repeat."""
    random = np.random.default_rng(5)
    texts = [(100 + i, "".join(random.choice(["a", "b", "é#", "|", " ", "  ", "\t", "\n"], 30 * i))) for i in range(40)]
    texts += [(200 + i, " ".join(random.choice(["x", "y"], 25 + i))) for i in range(40)]
    documents = rows.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    expected = []
    for doc_id, text in documents.collect():
        words, lines = WORDS.findall(text or ""), [line for line in (text or "").split("\n") if WORDS.search(line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(8)}
        symbols = sum((text or "").count(c) for c in "#*$%&|<>")
        expected.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)))
    got = line_quality.line_quality(documents.selectExpr("*", "'h' source"))
    got = got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert by_id(got) == sorted(expected, key=lambda row: (row[0] is None, row[0] or 0, str(row)))


def test_lines_count_in_every_text_that_differs(spark):
    shared = "\n".join(f"menu entry {j} of this site" for j in range(20))
    lines = [(i, f"{shared}\nown line {i}", "h") for i in range(60)] + [(100 + i, "all copies say the same words " * 4, "g") for i in range(60)]
    documents = spark.createDataFrame(lines, "doc_id long, text string, source string")
    result = {row["doc_id"]: row["n_boilerplate_words"] for row in line_quality.line_quality(documents, line_documents=50).collect()}
    assert result == {i: 120 if i < 100 else 0 for i, _, _ in lines}


def test_long_lines_can_be_boilerplate(spark):
    notice = " ".join(f"notice{j}" for j in range(45))
    documents = spark.createDataFrame([(i, f"{notice}\nown line {i}", "h") for i in range(6)], "doc_id long, text string, source string")
    result = line_quality.line_quality(documents, line_documents=3).collect()
    assert all(row["n_boilerplate_words"] == 45 and not row["kept"] for row in result)


def test_bpe_agrees_with_the_library_and_round_trips(rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    ours = byte_bpe.load_bpe(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ours.ranks, special_tokens={})
    odd = ["", " ", "  a", "a  b ", "a \n b", "\x1cx \x1dy", "a\xa0b 　c", "don't  we'll x²", "<|endoftext|>", "x, 'tis it's!"]
    for text in odd + [row["text"] or "" for row in rows.collect()]:
        ids = ours.encode(text)
        assert ids == library.encode_ordinary(text)
        assert ours.decode(ids).decode() == text
    assert byte_bpe.encoded_documents(rows).count() == rows.count()


def test_remembered_results_stay_bounded():
    memory = remembered.Remembered(str.upper, 100)
    for i in range(5000):
        for key in (f"k{i % 300}", f"{i}" * 20, f"{i:065d}"):
            assert memory[key] == key.upper()
        held = [*memory, *memory.older]
        assert len(held) <= 200 and sum(map(len, held)) <= 2 * (100 * remembered.MEAN_LENGTH + remembered.LONGEST)
    assert max(map(len, held)) <= remembered.LONGEST


def test_packed_ids_are_those_of_the_library(spark):
    """Mixed scripts, long runs without spaces and odd white space, made up for the test."""
    texts = ["Two  words,\tand\nmore.", "漢字かな交じり文" * 300, "x" * 5000, "a\xa0b\u3000c 12345 don't", "", None, "é́ 🙂🙂 ##--!!"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    placed = packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in placed if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[at : at + 2048].tobytes()) for at in range(0, len(ids), 2048)]


def test_packing_places_every_token_once(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    placed = packing.packed_pieces(rows).toPandas()
    expected = sum(len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) + 1 for row in rows.collect())
    assert placed["length"].sum() == expected
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= packing.CAPACITY


def test_bins_are_filled_exactly_where_lengths_allow():
    assert packing.fullest_filling({5: 2, 4: 1, 3: 3}, 11) == {5: 1, 3: 2}
    plan = packing.plan_bins({6: 100, 4: 100, 3: 2, 7: 2}, 10)
    assert sum(times for times, _ in plan) == 102


def test_elements_without_end_tags():
    text = "The article is long enough to count as the content of its page."
    for start in ("<p class='notice'>Cookies<p>", "<ul><li class='ad'>Buy<li>", "<table><tr><td class='ad'>Buy<td>", "<dl><dt class='ad'>Buy<dd>"):
        assert page_text.main_text(start + text) == text
    for tag in ("<div>", "<div class='ad'><article>x", "<p><ul>", "<li><div>"):
        start = time.process_time()
        page_text.main_text(tag * 50_000 + text)
        assert time.process_time() - start < 5


def test_main_text_of_pages():
    article = "<article><h1>A &amp; B</h1><p>First  line<br>goes on.<p>Ok.</article>"
    page = f"<title>t</title><nav><a>menu</a></nav>{article}<div class='comments'><p>me too</p></div><footer>f</footer>"
    assert page_text.main_text(page) == "A & B\nFirst line goes on.\nOk."
    assert page_text.main_text(None) == page_text.main_text("<script>x</script>") == ""
    assert page_text.main_text("plain &am") == "plain &am"


@pytest.mark.parametrize("name", ["content has-sidebar", "no-sidebar", "page social", "layout-with-sidebar"])
def test_articles_in_elements_named_after_furniture(name):
    article = "<article><div class='article-header'><h1>Head</h1></div><p>First line.</p></article>"
    comments = "<div id='comments'><article><p>me too</p></article></div>"
    assert page_text.main_text(f"<div class='{name}'><p>Before.</p>{article}{comments}</div>").splitlines()[-2:] == ["Head", "First line."]
    if "sidebar" in name:
        assert page_text.main_text(f"<div class='{name}'><p>No <i class='ad'>buy</i> article.</p></div>") == "No article."


def test_near_duplicate_classes_follow_chains_as_comparing_all_pairs_does(spark):
    """Texts made up for the test: each changes a few words of the one before, so ends of a chain differ."""
    random = np.random.default_rng(7)
    texts = []
    for chain in range(4):
        words = [f"w{chain}x{i}" for i in range(120)]
        for step in range(25):
            for at in random.integers(0, 120, 2):
                words[at] = f"c{chain}s{step}a{at}"
            texts.append(list(words))
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in texts]
    expected = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if label == high else label for label in expected]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    got = {row["doc_id"]: row["class_id"] for row in near_dedup.near_duplicate_classes(documents).collect()}
    assert got == dict(enumerate(expected))


def test_near_copies_are_found_among_many_texts_on_one_template(spark, monkeypatch):
    """Texts made up for the test: one bucket holds them all, and only the last fifty have a near copy."""
    texts = []
    for i in range(400):
        texts.append([f"own{i}x{at}" if at % 38 == i % 30 else f"t{at}" for at in range(300)])
    texts += [[*words[:-3], "an", "other", "end"] for words in texts[350:]]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    bucket = documents.selectExpr("1L as key", "doc_id", "0L as first")
    monkeypatch.setattr(near_dedup, "shared_buckets", lambda documents: bucket)
    got = {row["doc_id"]: row["class_id"] for row in near_dedup.near_duplicate_classes(documents).collect()}
    assert got == {i: i if i < 400 else i - 50 for i in range(450)}
