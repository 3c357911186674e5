"""Long-run share of traffic per page under observed page-to-page moves.

The share vector solves share(b) = (1 - d) / |V| + d * sum_a share(a) P(a, b)
over the pages V that appear in any hop, with P(a, b) the fraction of a's
hops that go to b, a page without outgoing hops moving to every page of V
equally, and damping d = 0.85.

It is found by power iteration in Spark.  Each step joins the shares with the
transition table and sums per target page: one pass over the distinct page
pairs, never over the raw log.  Lineage is cut by a reliable checkpoint after
every step, and only two sums per step reach the driver.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import pages as P
from clickflow.operators import sessions as S
from clickflow.sources.tables import read_actions

DAMPING = 0.85


def transition_table(hops: DataFrame) -> DataFrame:
    """(from_page, to_page, p): fraction of a page's hops that go to each page."""
    counts = P.hop_counts(hops)
    out = counts.groupBy("from_page").agg(F.sum("hop_count").alias("out_count"))
    return counts.join(out, "from_page").select(
        "from_page", "to_page", (F.col("hop_count") / F.col("out_count")).alias("p")
    )


def stationary_share(
    transitions: DataFrame, damping: float = DAMPING, tol: float = 1e-14, max_iter: int = 500
) -> DataFrame:
    """Stationary share of every page in ``transitions`` (from_page, to_page, p).

    Stops when a step moves less than ``tol`` of the traffic and fails if
    ``max_iter`` steps do not get there.
    """
    spark = transitions.sparkSession
    transitions = transitions.checkpoint(eager=True)
    leaving = transitions.select(F.col("from_page").alias("page_id"), F.lit(False).alias("final"))
    reached = transitions.select(F.col("to_page").alias("page_id"), F.lit(True).alias("final"))
    pages = leaving.unionByName(reached).groupBy("page_id").agg(F.min("final").alias("final")).checkpoint(eager=True)
    n = pages.count()
    if n == 0:
        return spark.createDataFrame([], "page_id long, share double")

    shares = pages.select("page_id", "final", F.lit(1.0 / n).alias("share"), F.lit(0.0).alias("change"))
    stuck = pages.where("final").count() / n
    for _ in range(max_iter):
        moved = shares.join(transitions, F.col("page_id") == F.col("from_page")).select(
            F.col("to_page").alias("page_id"), F.lit(True).alias("final"), (F.col("share") * F.col("p")).alias("flow"), F.lit(0.0).alias("old")
        )
        old = shares.select("page_id", "final", F.lit(0.0).alias("flow"), F.col("share").alias("old"))
        everywhere = (1 - damping + damping * stuck) / n
        shares = (
            moved.unionByName(old)
            .groupBy("page_id")
            .agg(F.min("final").alias("final"), (everywhere + damping * F.sum("flow")).alias("share"), F.sum("old").alias("old"))
            .select("page_id", "final", "share", F.abs(F.col("share") - F.col("old")).alias("change"))
            .checkpoint(eager=True)
        )
        change, stuck = shares.agg(F.sum("change"), F.sum(F.when(F.col("final"), F.col("share")).otherwise(0.0))).first()
        if change <= tol:
            return shares.select("page_id", "share")
    raise RuntimeError(f"page shares still moved by {change} after {max_iter} steps")


def page_flow_stationary_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary share of traffic per page over the whole log's hops."""
    return stationary_share(transition_table(S.page_moves(read_actions(spark, data_dir))))
