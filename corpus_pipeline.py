"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it leaves to
the next one; the last returns where their pieces lie.  ``run`` stores every
stage's result in the session's shared folder and reads it again, so a lost
executor costs no more than the current stage.

Documents differ widely in length.  Python tasks therefore receive them in
batches of bounded bytes, not of a fixed number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm.exact_duplicates import exact_duplicates
from bunkhouse.llm.jobs import TOXIC, learnable_labels, piece_columns
from bunkhouse.llm.mixing import mix_sources
from bunkhouse.llm.packing import pack_documents
from bunkhouse.llm.sending import batches_of
from bunkhouse.llm.simhash import near_duplicates
from bunkhouse.llm.toxicity import score_toxicity
from bunkhouse.session import run_dir

BATCH_SIZE = "8m"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject, each with a number of its own, ``row_no``."""
    scored = score_toxicity(docs, learnable_labels(spark, folder), threshold=TOXIC, with_rows=True)
    return scored.where(F.col("score") < TOXIC).select("row.*").withColumn("row_no", F.monotonically_increasing_id())


def first_of_each(docs: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """Exactly one document of each group: the smallest id, and of equal ids the smallest number.

    ``groups`` holds every ``row_no`` as ``id``, with its group.  Documents
    without an id come last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_no")
    placed = groups.select(F.col("id").alias("row_no"), group).join(docs.select("row_no", "doc_id"), "row_no")
    first = placed.groupBy(group).agg(F.min(order).alias("first")).select("first.row_no")
    return docs.join(first, "row_no", "left_semi").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text but for white space."""
    return first_of_each(docs, exact_duplicates(docs, "row_no"), "keep_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates(docs, "row_no", shingle_words=4, max_bits=4)
    return first_of_each(docs, groups, "component_id").drop("row_no")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, in random order within each file.

    Mixing leaves documents ordered by size; a reader would then hold the longest
    ones all at once.
    """
    mixed = mix_sources(docs).where("copies > 0")
    mixed = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return mixed.sortWithinPartitions(F.xxhash64("doc_id", "copies")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs).select(*piece_columns())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_dir(spark, "corpus")
    with batches_of(spark, BATCH_SIZE):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{target}/{number}"
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
