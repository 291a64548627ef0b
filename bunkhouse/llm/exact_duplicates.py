"""Exact duplicate texts, found through an exchange of compressed fingerprints.

1. Every partition sorts its texts' fingerprints and sends each owner, which
   answers for one range of fingerprints, its part as a Golomb-coded list.  A
   fingerprint goes there twice at most, however many copies the partition has.
2. An owner answers every list with a bitmap of the fingerprints that more than
   one text has.
3. Every partition receives the answers to its own lists.  Texts that they clear are
   unique; only the suspects' texts are shuffled, once per partition and text, and
   compared byte by byte.

No task or driver holds more than one partition's or one owner's fingerprints.
A text that its partition never listed, because the rows were dealt out anew in
between, is a suspect too, so the result doesn't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.session import run_dir

PRINT_BITS = 56
OWNED_TEXTS = 1 << 20
SEND_AFTER = 1 << 20
ANSWER = "sender int, owner long, code binary, marks binary"


def normalised(text: bytes | None) -> bytes:
    """The text with each run of white space as one space; NULL is empty."""
    text = text or b""
    words = text.split()
    if not words:
        return b" " if text else b""
    before = b" " if text[:1].isspace() else b""
    after = b" " if text[-1:].isspace() else b""
    return before + b" ".join(words) + after


def encode(values: np.ndarray) -> bytes:
    """Golomb code of sorted whole numbers: gaps as unary quotient and fixed remainder.

    The divisor is the power of two near the mean gap.
    """
    gaps = np.diff(values, prepend=values[:1] * 0).astype(np.int64)
    width = max(0, int(values[-1] // len(values)).bit_length() - 1)
    quotients = np.zeros(int((gaps >> width).sum()) + len(gaps), np.uint8)
    quotients[np.cumsum((gaps >> width) + 1) - 1] = 1
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    head = np.array([len(gaps), width, len(quotients)], "<i8").tobytes()
    return head + np.packbits(quotients).tobytes() + np.packbits(remainders.astype(np.uint8)).tobytes()


def decode(code: bytes) -> np.ndarray:
    """The sorted numbers of ``encode``."""
    count, width, unary = np.frombuffer(code, "<i8", 3).tolist()
    bits = np.frombuffer(code, np.uint8, offset=24)
    split = -(-unary // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(bits[:split], count=unary)), prepend=-1) - 1
    remainders = np.unpackbits(bits[split:], count=count * width).reshape(count, width)
    return np.cumsum((quotients << width) + remainders.astype(np.int64) @ (1 << np.arange(width, dtype=np.int64)))


def _print(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big") >> (64 - PRINT_BITS)


def _send(batches: Iterator[pa.RecordBatch], owner_bits: int) -> Iterator[pa.RecordBatch]:
    """One compressed list per owner of the partition's sorted fingerprints."""
    kept: list[int] = []
    sender = TaskContext.get().partitionId()

    def lists() -> pa.RecordBatch:
        prints, copies = np.unique(np.array(kept, np.int64), return_counts=True)
        prints = np.repeat(prints, np.minimum(copies, 2))
        owners = prints >> (PRINT_BITS - owner_bits)
        parts = np.split(prints, np.flatnonzero(np.diff(owners)) + 1) if len(prints) else []
        heads = [int(p[0]) >> (PRINT_BITS - owner_bits) for p in parts]
        rest = (1 << (PRINT_BITS - owner_bits)) - 1
        codes = pa.array([encode(p & rest) for p in parts], pa.binary())
        columns = [pa.array([sender] * len(parts), pa.int32()), pa.array(heads, pa.int64()), codes]
        return pa.RecordBatch.from_arrays(columns, names=["sender", "owner", "code"])

    for batch in batches:
        for text in batch.column(0).cast(pa.binary()):
            kept.append(_print(hashlib.sha256(normalised(text.as_py())).digest()))
        if len(kept) >= SEND_AFTER:
            yield lists()
            kept.clear()
    yield lists()


def _answer(table: pa.Table) -> pa.Table:
    """Every list that the owner received, with a bitmap of its fingerprints that come twice among all lists."""
    lists = [decode(x.as_py()) for x in table.column("code")]
    prints = np.sort(np.concatenate(lists))
    twice = np.unique(prints[1:][prints[1:] == prints[:-1]])
    marks = [np.packbits(np.isin(x, twice)).tobytes() for x in lists]
    return table.append_column("marks", pa.array(marks, pa.binary()))


def _answers(folder: str, owner_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints that this partition had listed, and whether each comes twice."""
    store, path = fs.FileSystem.from_uri(f"{folder}/sender={TaskContext.get().partitionId()}")
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    prints, twice = [], []
    for row in parquet.read_table(path, filesystem=store, partitioning=None).to_pylist():
        own = decode(row["code"])
        prints.append(own | row["owner"] << (PRINT_BITS - owner_bits))
        twice.append(np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=len(own)).astype(bool))
    prints, first = np.unique(np.concatenate(prints), return_index=True)
    return prints, np.concatenate(twice)[first]


def _check(batches: Iterator[pa.RecordBatch], folder: str, owner_bits: int) -> Iterator[pa.RecordBatch]:
    """Digest of every text, and the text itself unless the answers clear it."""
    prints, twice = _answers(folder, owner_bits)
    unique = prints[~twice]
    for batch in batches:
        texts = [normalised(text.as_py()) for text in batch.column(1).cast(pa.binary())]
        digests = [hashlib.sha256(text).digest() for text in texts]
        cleared = np.isin(np.array([_print(digest) for digest in digests], np.int64), unique)
        suspects = [None if clear else text for text, clear in zip(texts, cleared, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(suspects, pa.binary())],
            names=["id", "digest", "suspect"],
        )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal when they agree after each run of white space became one
    space; NULL counts as empty.  The row with a group's smallest id is kept;
    rows that repeat both id and text share that decision.  A row without an id is kept
    only if no row of its group has one.  Other columns of ``docs`` are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    folder = run_dir(spark, "duplicate-answers")
    owner_bits = max(1, (rows.count() // OWNED_TEXTS).bit_length())
    sent = rows.select("text").mapInArrow(partial(_send, owner_bits=owner_bits), "sender int, owner long, code binary")
    answer = partial(_answer)
    answers = sent.groupBy("owner").applyInArrow(lambda table: answer(table), ANSWER)
    answers.repartition("sender").write.partitionBy("sender").parquet(folder)
    check = partial(_check, folder=folder, owner_bits=owner_bits)
    checked = rows.mapInArrow(check, "id long, digest binary, suspect binary")
    groups = (
        checked.where("suspect is not null")
        .groupBy("digest", "suspect")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("digest", "keep_id", "group_size")
    )
    return checked.join(groups, "digest", "left").select(
        "id",
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("keep_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
