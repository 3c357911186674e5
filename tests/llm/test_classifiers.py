"""Held-out accuracy of the trained scores, and their behaviour without labels."""

from pyspark.sql import functions as F

from clickflow.llm import quality_rules, toxicity
from clickflow.llm.labelled import labels_of


def held_out_accuracy(spark, folder, scores, label):
    return (
        scores.where("held_out").join(labels_of(spark, folder), "doc_id")
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    )


def test_toxicity_on_held_out_documents(spark, sf_dir):
    assert held_out_accuracy(spark, sf_dir, toxicity.toxicity_scores_job(spark, sf_dir), "toxic") > 0.93


def test_quality_on_held_out_documents(spark, sf_dir):
    assert held_out_accuracy(spark, sf_dir, quality_rules.quality_scores_job(spark, sf_dir), "quality") > 0.93


def test_without_labels_every_text_scores_zero(spark, rows):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for scores in (toxicity.toxicity_scores(rows, none), quality_rules.quality_scores(rows, none)):
        assert {row["score"] for row in scores.collect()} == {0.0} and scores.count() == rows.count()
    assert toxicity.without_toxic(rows, none).columns == rows.columns


def test_large_ids_next_to_missing_ones_stay_exact(spark, sf_dir):
    ids = [2**60 + 1, None]
    documents = spark.createDataFrame([(i, "a plain text", i) for i in ids], "doc_id long, text string, score long").coalesce(1)
    left = toxicity.without_toxic(documents, toxicity.training_labels(spark, sf_dir))
    assert [row["doc_id"] for row in left.collect()] == ids
    learned = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = toxicity.fit_toxicity(learned, toxicity.training_labels(spark, sf_dir))
    assert model.trees is not None
    assert [row["doc_id"] for row in model.scored(documents.drop("score")).collect()] == ids
