"""Text quality from a sparse ensemble of rules over text statistics.

Shallow trees fitted to labelled texts propose rules: every path from a root
is a conjunction of bounds on statistics.  A logistic regression with an
absolute-value penalty keeps the few that matter, and these become one Spark
column expression, so scoring is a plain projection.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.labelled import id_remainder, labelled_sample, labels_of
from clickflow.llm.storage import documents_of, written

TREES = 20
DEPTH = 3
PENALTY = 0.002

Rule = tuple[tuple[str, str, float], ...]

STATISTICS = ["length", "word_length", "symbols", "capitals", "digits", "shouts", "distinct_words", "line_length"]


def with_statistics(documents: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the STATISTICS of every text; null texts count as empty.

    Small letters, spaces, stops and commas are dropped once; what is left is
    short in prose, so the character counts that follow read little.
    """
    size = lambda column: F.length(column).cast("double")
    without = lambda column, chars: size(column) - size(F.regexp_replace(column, chars, ""))
    rows = documents.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("rest", F.regexp_replace("text", r"[\p{Ll}\x20.,]+", "")).withColumn("words", F.split("text", r"\s+"))
    chars, words = F.greatest(size("text"), F.lit(1.0)), F.size("words").cast("double")
    return rows.select(
        *keep,
        F.log1p(size("text")).alias("length"),
        (size("text") / words).alias("word_length"),
        (without("rest", r"[#*$%&|<>{}\[\]\\^~=_]+") / chars).alias("symbols"),
        (without("rest", r"\p{Lu}+") / chars).alias("capitals"),
        (without("rest", r"[0-9]+") / chars).alias("digits"),
        (without("rest", r"[!?]+") / chars).alias("shouts"),
        (F.size(F.array_distinct("words")) / words).alias("distinct_words"),
        F.log1p(size("text") / (1 + without("rest", r"\n"))).alias("line_length"),
    )


def tree_rules(description: str) -> list[Rule]:
    """Every path from a root in the printed trees, as bounds on statistics."""
    rules, path = {}, []
    for indent, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), (STATISTICS[int(feature)], sign, float(bound))))
        rules[tuple(sorted({step for _, step in path}))] = None
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all bounds of the rule hold, else 0.0."""
    bounds = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in rule]
    return reduce(Column.__and__, bounds).cast("double")


def fit_rules(sample: DataFrame) -> tuple[float, list[tuple[float, Rule]]]:
    """Intercept and the weighted rules that survive the penalty; ``sample`` has STATISTICS and label."""
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1).fit(features)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        rules = [((STATISTICS[0], ">", -1.0),)]
    marked = sample.select("label", F.array(*map(rule_column, rules)).alias("marks"))
    model = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60).fit(
        marked.select("label", array_to_vector("marks").alias("features"))
    )
    weights = [(float(w), rule) for w, rule in zip(model.coefficients, rules) if abs(w) > 1e-6]
    return float(model.intercept), weights


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score from 0 to 1 and 0/1 prediction for every document.

    ``labels`` holds doc_id and quality of the documents to learn from.
    Without examples of both kinds every document gets the share of good ones
    among the labels, 0 if there are none.
    """
    spark = documents.sparkSession
    sample = labelled_sample(documents, labels, "quality")
    sample = written(spark, with_statistics(sample, "label").coalesce(1), "quality-sample")
    share = sample.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return documents.select("doc_id", F.lit(share).alias("score"), F.lit(int(share >= 0.5)).alias("predicted"))
    intercept, rules = fit_rules(sample)
    total = reduce(Column.__add__, [weight * rule_column(rule) for weight, rule in rules], F.lit(intercept))
    scored = with_statistics(documents, "doc_id").select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with every third document held out of the training."""
    labels = labels_of(spark, folder).where(id_remainder(3) != 1)
    scores = quality_scores(documents_of(spark, folder), labels)
    return scores.select("doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
