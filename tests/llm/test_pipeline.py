"""The corpus pipeline: every stage on odd rows, and all stages in a row."""

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The odd rows and a made-up text with personal data, in the usual columns and one more."""
    contact = [(30, "write to kim@example.org or call +1 (555) 010-2233 today")]
    contact = spark.createDataFrame(contact, "doc_id long, text string")
    return rows.unionByName(contact, allowMissingColumns=True)


@pytest.mark.parametrize(
    "name, gone",
    [("toxicity", set()), ("exact_dedup", {4, 6}), ("near_dedup", {2, 3, 4, 10}), ("personal_data", set())],
)
def test_stages_keep_columns_and_clean_rows(spark, documents, sf_dir, name, gone):
    left = STAGES[name](spark, documents, sf_dir)
    assert left.columns == documents.columns
    ids = {row["doc_id"] for row in documents.collect()}
    assert ids - {row["doc_id"] for row in left.collect()} - {None} == gone
    assert STAGES[name](spark, documents.limit(0), sf_dir).count() == 0


def test_masked_texts_have_new_lengths(spark, documents, sf_dir):
    masked = {row["doc_id"]: row for row in STAGES["personal_data"](spark, documents, sf_dir).collect()}
    assert "example.org" not in masked[30]["text"] and "010" not in masked[30]["text"]
    assert masked[30]["n_chars"] == len(masked[30]["text"])
    assert masked[5]["text"] in (None, "") and masked[8]["text"] == "a b c"


def test_all_stages_pack_what_is_left(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir).toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces["offset"] + pieces["length"]
    same = pieces["sequence_id"].eq(pieces["sequence_id"].shift())
    assert len(pieces) and ends.max() <= 2048
    assert (pieces["offset"] == ends.shift(fill_value=0).where(same, 0)).all()
    ids = {row["doc_id"] for row in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect()}
    assert set(pieces["doc_id"].dropna()) < ids
