"""From raw documents to packed training sequences.

Toxic documents go, of equal and nearly equal texts one stays, personal data
is masked, and what is left is packed into sequences.  Every stage reads what
the one before has written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.exact_dedup import drop_exact_copies
from clickflow.llm.near_dedup import near_duplicate_classes
from clickflow.llm.packing import packed_pieces
from clickflow.llm.personal_data import without_personal_data
from clickflow.llm.storage import documents_of, written
from clickflow.llm.toxicity import training_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, training_labels(spark, folder))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of every class; rows without an id stay."""
    others = near_duplicate_classes(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask the texts and count their characters anew."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents in ``folder`` that pass the stages."""
    table = documents_of(spark, folder)
    for name, stage in STAGES:
        table = written(spark, stage(spark, table, folder), f"corpus-{name}")
    return table
