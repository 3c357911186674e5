"""Page sequences that many sessions follow, with other pages allowed in between.

The search goes by length.  A path can only be frequent if it is so without its
first page and without its last, so only such paths are tried.  Each session is
stored once, as the list of its pages, and every length looks through the lists
again; only the counts per path are exchanged between tasks.

A session of more than ``chunk`` actions, as a crawler has, is never one list in
one task.  Its places are kept per page in chunks of bounded length.  For every
frequent path it follows, the earliest place where it has completed the path is
kept, and the path grows by the next place of a further page.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import sessions as S
from clickflow.sources.tables import read_actions

MIN_SHARE = 0.05
MIN_SESSIONS = 10
CHUNK = 1024

COUNTS = "path array<bigint>, session_count bigint"


def followed_paths(pages: list[int], tree: dict, length: int) -> list[tuple]:
    """The paths of ``length`` pages in ``tree`` that a session follows.

    The tree leads from page to page, and from a path's last page to the path.
    """
    # For every number of actions left: each page still to come, and the actions left after its next view.
    ahead = [{}]
    for page in reversed(pages):
        ahead.append(ahead[-1] | {page: len(ahead) - 1})
    ends = [(tree, ahead[-1])]
    for _ in range(length):
        ends = [(node[page], ahead[left]) for node, coming in ends for page, left in coming.items() if page in node]
    return [path for path, _ in ends]


def _counts_in_lists(lists: DataFrame, paths: list[tuple]) -> DataFrame:
    """How many of the page lists follow each of the paths, which are all of one length."""
    tree, length = {}, len(paths[0]) if paths else 0
    for path in paths:
        node = tree
        for page in path[:-1]:
            node = node.setdefault(page, {})
        node[path[-1]] = path

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for pages in batch["pages"].to_pylist():
                found.update(followed_paths(pages, tree, length))
        columns = [pa.array(map(list, found), pa.list_(pa.int64())), pa.array(found.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["path", "session_count"])

    return lists.select("pages").mapInArrow(count, COUNTS)


def _longer(paths: list[tuple]) -> list[tuple]:
    """Paths of one page more that are among ``paths`` without their first page and without their last."""
    tails = defaultdict(list)
    for path in paths:
        tails[path[:-1]].append(path[-1])
    return [(*path, page) for path in paths for page in tails[path[1:]]]


def frequent_page_paths(
    actions: DataFrame, min_share: float = MIN_SHARE, min_sessions: int = MIN_SESSIONS, chunk: int = CHUNK
) -> DataFrame:
    """Paths of two or more pages that at least ``min_share`` of the sessions and ``min_sessions`` follow.

    The frequent paths of each length go through the driver.  Their number depends
    on the share and on how many pages a session has, not on how many sessions there are.
    """
    spark = actions.sparkSession
    lists = S.page_lists(actions, chunk).checkpoint()
    short = lists.where("session_id is null")
    places = (
        lists.where("session_id is not null")
        .select("session_id", "before", F.posexplode("pages").alias("at", "page_id"))
        .select("session_id", "page_id", (F.col("before") + F.col("at") + 1).alias("place"))
        .groupBy("session_id", "page_id", F.floor(F.col("place") / chunk).alias("chunk"))
        .agg(F.sort_array(F.collect_list("place")).alias("places"))
        .checkpoint()
    )
    sessions = short.count() + places.select("session_id").distinct().count()
    counts = short.select(F.explode(F.array_distinct("pages")).alias("page_id")).groupBy(F.array("page_id").alias("path")).agg(F.count("*").alias("session_count"))
    followed = places.groupBy("session_id", F.array("page_id").alias("path")).agg(F.min(F.col("places")[0]).alias("end"))
    result, length = [], 1
    while True:
        long_counts = followed.groupBy("path").agg(F.count("*").alias("session_count"))
        totals = counts.unionByName(long_counts).groupBy("path").agg(F.sum("session_count").alias("session_count"))
        enough = (F.col("session_count") / F.lit(sessions) >= min_share) & (F.col("session_count") >= min_sessions)
        frequent = [(tuple(path), n) for path, n in totals.where(enough).collect()]
        result += frequent if length > 1 else []
        tried = _longer([path for path, _ in frequent])
        if not tried:
            break
        counts = _counts_in_lists(short, tried)
        further = spark.createDataFrame([(path[:-1], path[-1]) for path in tried], "path array<bigint>, page_id bigint")
        after = F.filter("places", lambda place: place > F.col("end"))[0]
        followed = (
            followed.join(further, "path").join(places, ["session_id", "page_id"])
            .where(F.col("places")[F.size("places") - 1] > F.col("end"))
            .groupBy("session_id", F.concat("path", F.array("page_id")).alias("path"))
            .agg(F.min(after).alias("end"))
            .checkpoint()
        )
        length += 1
    return spark.createDataFrame(result, COUNTS).select(
        F.concat_ws(">", F.col("path").cast("array<string>")).alias("path"),
        F.size("path").alias("page_count"),
        "session_count",
        (F.col("session_count") / F.lit(sessions or 1)).alias("session_share"),
    )


def frequent_page_paths_job(spark: SparkSession, data_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    return frequent_page_paths(read_actions(spark, data_dir), min_share)
