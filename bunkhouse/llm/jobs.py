"""Corpus jobs over a data folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.llm.archives import archive_pages
from bunkhouse.llm.exact_duplicates import exact_duplicates
from bunkhouse.llm.main_text import extract_main_text
from bunkhouse.llm.mixing import mix_sources
from bunkhouse.llm.packing import pack_documents
from bunkhouse.llm.quality import judge_quality
from bunkhouse.llm.simhash import near_duplicates
from bunkhouse.llm.suffix_tree import score_texts
from bunkhouse.llm.toxicity import score_toxicity
from bunkhouse.llm.url_filter import Rule, filter_urls
from bunkhouse.llm.vector_codes import encode_vectors

#: Documents with this toxicity score or more are rejected.
TOXIC = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 4-word shingles, at most 4 bits apart."""
    return near_duplicates(_documents(spark, folder), shingle_words=4, max_bits=4).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text but for white space."""
    return exact_duplicates(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a corpus mixed to source weights takes."""
    return mix_sources(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def piece_columns() -> list[Column]:
    """Place and content of a packed piece, its tokens as their checksum."""
    names = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    return [*map(F.col, names), F.crc32("ids").alias("ids_crc32")]


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, folder)).select(*piece_columns())


def _held_out(parts: int) -> Column:
    """One of ``parts`` equal parts of the documents, told by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def learnable_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels of three quarters of the documents; the others test what is learnt."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out(4))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of them."""
    scored = score_toxicity(_documents(spark, folder), learnable_labels(spark, folder), threshold=TOXIC)
    scored = scored.withColumnRenamed("id", "doc_id")
    predicted = (F.col("score") >= TOXIC).cast("int")
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score", predicted.alias("predicted"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    held_out = _held_out(7)
    docs = _documents(spark, folder)
    scored = score_texts(docs, docs.where(~held_out)).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return judge_quality(_documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance",
    )


#: Which sites and sections the corpus takes: the longest fitting rule decides.
URL_RULES = (
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that says so."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of each page once all pages are written and read back."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet")).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = extract_main_text(pages).withColumnRenamed("main_text", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of four bytes for every embedding, its error and that of its label."""
    codes, codebooks = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    entries = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(entries).alias("codebooks_sha256"),
    )
