"""Toxicity scores from boosted trees over dense text features.

A lexicon of insults is the heart of the features: common ones are given, and
words or word beginnings that mark toxic documents are learned from labelled
texts.  Gradient-boosted trees weigh their density, their closeness to a
second-person pronoun, capitals, punctuation and disguised spelling.  Isotonic
regression turns the trees' output into a probability.  Lexicon, trees and
calibration each learn from documents of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from clickflow.llm.labelled import id_remainder, labelled_sample, labels_of
from clickflow.llm.storage import documents_of, written

# Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons stupid dumb loser losers pathetic scum worthless trash clown disgusting
imbecile cretin jerk fool filthy vermin dummkopf trottel depp abschaum widerlich erbärmlich
débile crétin abruti minable ordure pathétique idiota imbécil estúpido estúpida basura asqueroso patético
""".split()
SECOND_PERSON = set("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted vosotros".split())
NEAR = 4
STEM = 5
LEARNED_FROM = 3
WORTH = 0.8
TREES = 20

FEATURES = [
    "insult_share", "insults", "stem_share", "stems", "insults_near_you", "capitals", "marks", "disguised", "length",
]
FOLDS = {"lexicon": (0, 4), "trees": (4, 8), "calibration": (8, 10)}

_words = re.compile(r"[^\W\d_]+").findall
_disguised = re.compile(r"(?<=[^\W\d_])[*@$#0-9]+(?=[^\W\d_])").findall


def text_features(text: str, insults: set[str], stems: set[str]) -> tuple[float, ...]:
    """Values of FEATURES; all zero for a text without words."""
    written_words = _words(text)
    n = len(written_words)
    if not n:
        return (0.0,) * len(FEATURES)
    words = [w.lower() for w in written_words]
    hits = [i for i, w in enumerate(words) if w in insults]
    beginnings = sum(w[:STEM] in stems for w in words) if stems else 0
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    marks = text.count("!") + text.count("?")
    return (
        len(hits) / n, float(len(hits)), beginnings / n, float(beginnings), near / n,
        sum(map(str.isupper, written_words)) / n, marks / len(text), len(_disguised(text)) / n, float(np.log1p(n)),
    )


def learned_lexicon(sample: DataFrame) -> tuple[set[str], set[str]]:
    """Words and word beginnings of toxic documents that clean ones hardly use."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                words = set(_words(text.lower()))
                (toxic if label else clean).update(words | {w[:STEM] + "*" for w in words if len(w) > STEM})
        yield pd.DataFrame([(t, toxic[t], clean[t]) for t in {*toxic, *clean}], columns=["term", "toxic", "clean"])

    counts = sample.mapInPandas(count, "term string, toxic long, clean long")
    totals = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = totals.where((F.col("toxic") >= LEARNED_FROM) & (F.col("toxic") >= WORTH * (F.col("toxic") + F.col("clean"))))
    terms = [row["term"] for row in telling.select("term").collect()]
    return {*INSULTS, *(t for t in terms if t[-1] != "*")}, {t[:-1] for t in terms if t[-1] == "*"}


def with_features(documents: DataFrame, insults: set[str], stems: set[str], text: str = "text") -> DataFrame:
    """All columns of ``documents`` but ``text``, which must not be named as FEATURES, and the FEATURES of that text."""
    others = [name for name in documents.columns if name != text]

    @F.pandas_udf(StructType([StructField(name, DoubleType()) for name in FEATURES]))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(value or "", insults, stems) for value in texts], columns=FEATURES, dtype=float)

    # Not deterministic to the optimiser, which might else measure a text once for each use.
    return documents.select(*others, measure.asNondeterministic()(text).alias("measured")).select(*others, "measured.*")


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without trees every text gets ``share``."""

    share: float
    insults: set[str] = field(default_factory=set)
    stems: set[str] = field(default_factory=set)
    trees: GBTClassificationModel | None = None
    steps: IsotonicRegressionModel | None = None

    def scored(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """All columns of ``documents`` but ``text``, and ``score`` from 0 to 1."""
        if self.trees is None:
            return documents.drop(text).withColumn("score", F.lit(self.share))
        measured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            with_features(documents, self.insults, self.stems, text)
        )
        scored = self.steps.transform(self.trees.transform(measured).withColumn("raw", vector_to_array("probability")[1]))
        score = 0.99 * F.col("level") + 0.01 * F.col("raw")  # keeps the trees' order within a calibrated level
        return scored.select(*(name for name in documents.columns if name != text), score.alias("score"))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) covers.

    Without examples of both kinds every text will score the share of toxic
    ones among the labels, 0 if there are none.
    """
    spark = documents.sparkSession
    sample = written(spark, labelled_sample(documents, labels, "toxic"), "toxicity-sample")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(10))
    part = {name: sample.where((fold >= low) & (fold < high)) for name, (low, high) in FOLDS.items()}
    kinds = [part[name].select("label").distinct().count() for name in ("trees", "calibration")]
    if min(kinds) < 2:
        return ToxicityModel(sample.agg(F.avg("label")).first()[0] or 0.0)

    insults, stems = learned_lexicon(part["lexicon"])
    examples = {}
    for name in ("trees", "calibration"):
        measured = with_features(part[name].select("label", "text"), insults, stems).coalesce(1)
        examples[name] = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(written(spark, measured, f"toxicity-{name}"))
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=3, stepSize=0.3, seed=1).fit(examples["trees"])
    steps = IsotonicRegression(featuresCol="raw", predictionCol="level").fit(
        trees.transform(examples["calibration"]).select("label", vector_to_array("probability")[1].alias("raw"))
    )
    return ToxicityModel(0.0, insults, stems, trees, steps)


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, calibrated score from 0 to 1 and 0/1 prediction for every document; null texts count as empty."""
    scores = fit_toxicity(documents, labels).scored(documents.select("doc_id", "text"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    names = [f"own_{i}" for i in range(len(documents.columns))]
    scores = fit_toxicity(documents, labels).scored(documents.toDF(*names).withColumn("text", F.col(names[documents.columns.index("text")])))
    return scores.where("score < 0.5").select(*names).toDF(*documents.columns)


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels outside the fifth of the documents that is held out."""
    return labels_of(spark, folder).where(id_remainder(5) != 0)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    scores = toxicity_scores(documents_of(spark, folder), training_labels(spark, folder))
    return scores.select("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
