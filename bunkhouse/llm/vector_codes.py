"""Compress vectors to short codes: product quantisation with whole-number arithmetic.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Codebooks start as the parts of
the first vectors and improve in rounds: every part goes to its nearest entry,
then each entry moves to the mean of its parts.

Nearest entries are found by slicing and intersecting.  For each dimension the
entries' coordinates are sorted, and for every prefix of that order a bit mask
says which entries it holds.  The entries within a radius of a part in one
dimension are then two masks' difference, and the masks of all dimensions ANDed
leave the entries within that radius in each.  The nearest of them is the
nearest of all if it lies within the radius; otherwise its distance is the next
radius, which is sure to do.

Each round is one Spark job that adds up its parts by entry within every task.
Only the codebooks pass through the driver, and their size is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.session import run_dir

UNIT = 1024
# Whole coordinates are held within this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
FAR = np.iinfo(np.int64).max
SALTS = 32
BLOCK_ROWS = 4096


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vectors hold finite numbers only, each component as floor(1024 x)."""
    for batch in batches:
        vectors = batch.column("vector").cast(pa.list_(pa.float64()))
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        faults = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
        sound = (sizes > 0) & (faults[ends] == faults[ends - sizes])
        values = np.floor(np.clip(values[np.repeat(sound, sizes)], -LARGEST, LARGEST) * UNIT).clip(-LARGEST, LARGEST)
        offsets = np.concatenate([[0], np.cumsum(sizes[sound])]).astype(np.int32)
        vectors = pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32)))
        rest = batch.select(["id", "label"]).filter(pa.array(sound))
        yield pa.RecordBatch.from_arrays([*rest.columns, vectors], names=["id", "label", "vector"])


class Slices:
    """Finds the nearest entry of one codebook by sorted coordinates and prefix masks."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        count = len(entries)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        order = np.argsort(entries, axis=0)
        self.coordinates = np.take_along_axis(entries, order, 0).T.copy()
        nothing = np.zeros((1, bits.shape[1]), np.uint64)
        self.prefixes = [np.concatenate([nothing, np.bitwise_or.accumulate(bits[o])]) for o in order.T]
        # Half of all entries have another one this near, which makes a fair first guess.
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2) + np.diag(np.full(count, FAR // 2))
        self.radius = int(np.sqrt(np.median(gaps.min(1)))) + 1 if count > 1 else 1

    def within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bit masks of the entries that differ from each part by ``radius`` at most in every dimension."""
        found = None
        for values, coordinates, prefixes in zip(parts.T, self.coordinates, self.prefixes, strict=True):
            low = np.searchsorted(coordinates, values - radius, "left")
            high = np.searchsorted(coordinates, values + radius, "right")
            mask = prefixes[high] ^ prefixes[low]
            found = mask if found is None else found & mask
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        best, entry = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        rows, radius = np.arange(len(parts)), np.full(len(parts), self.radius)
        while len(rows):
            entry[rows], best[rows] = self._best_of(parts[rows], self.within(parts[rows], radius))
            unsure = best[rows] > radius**2
            rows, radius = rows[unsure], radius[unsure]
            found = best[rows]
            radius = np.where(found < FAR, np.sqrt(found.astype(float)).astype(np.int64) + 1, 2 * radius)
        return entry, best

    def _best_of(self, parts: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Sums of products are whole numbers; the smallest type that holds them exactly is the fastest.
        most = parts.shape[1] * int(max(np.abs(parts).max(), np.abs(self.entries).max())) ** 2
        exact = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
        lengths, entry_lengths = ((x**2).sum(1) for x in (parts, self.entries))
        parts, entries = parts.astype(exact), self.entries.astype(exact)
        best, nearest = np.full(len(parts), FAR), np.zeros(len(parts), np.int64)
        chosen = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little").T.astype(bool)
        for number, entry in enumerate(entries):
            rows = np.flatnonzero(chosen[number])
            products = (parts.take(rows, 0) @ entry).astype(np.int64)
            distances = lengths.take(rows) + entry_lengths[number] - 2 * products
            nearer = distances < best.take(rows)
            rows = rows[nearer]
            best[rows], nearest[rows] = distances[nearer], number
        return nearest, best


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            vectors = block.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield block, vectors.astype(np.int64).reshape(len(block), -1, width)


def _add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per codebook entry, the number of its parts and their sum."""
    parts, count, width = codebooks.shape
    slices = [Slices(book) for book in codebooks]
    totals = np.zeros((parts * count, width + 1), np.int64)
    for _, vectors in _blocks(batches, width):
        for part, book in enumerate(slices):
            entry, _ = book.nearest(vectors[:, part])
            values = np.column_stack([vectors[:, part], np.ones(len(vectors), np.int64)])
            order = np.argsort(entry, kind="stable")
            found, first = np.unique(entry[order], return_index=True)
            totals[part * count + found] += np.add.reduceat(values[order], first)
    used = np.flatnonzero(totals[:, -1])
    yield pa.RecordBatch.from_pydict({"entry": pa.array(used), "totals": pa.array(totals[used].tolist(), pa.list_(pa.int64()))})


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    slices = [Slices(book) for book in codebooks]
    for block, vectors in _blocks(batches, codebooks.shape[2]):
        found = [book.nearest(vectors[:, part]) for part, book in enumerate(slices)]
        codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
        codes = pa.array([row.tobytes() for row in codes], pa.binary())
        error = pa.array(sum(distance for _, distance in found))
        yield pa.RecordBatch.from_arrays([block["id"], block["label"], codes, error], names=["id", "label", "code", "error"])


def encode_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as whole numbers (part, entry, position).

    The codes' columns are ``id``, ``label``, ``code`` (a byte per part), ``error``
    (squared distance between the vector and what its code stands for, in units of
    1/1024) and ``label_error`` (the error of all vectors with the same label).

    Dropped are vectors that are NULL or empty, hold NULL or non-finite components, or
    differ in length from the one with the smallest id; that length must be a
    multiple of ``parts``.  Components beyond 65,536 count as that.  Codebooks
    start from the vectors with the smallest ids, of equal ids the smaller vector,
    NULL ids last; with fewer vectors than ``entries`` they have fewer entries.  Repeated
    rows are encoded each.  Other columns are not read.  An empty table gives no
    codes and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-codes")
    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_column, label_column))
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    )
    typed = f"id {id_type}, label {label_type}"
    rows.mapInArrow(whole_vectors, f"{typed}, vector array<int>").write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    first = whole.orderBy(F.asc_nulls_last("id"), "vector").limit(1).collect()
    size = len(first[0]["vector"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    whole = whole.where(F.size("vector") == size)
    start = [r["vector"] for r in whole.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2).copy()

    width = size // parts
    for _ in range(rounds if start else 0):
        sums = whole.select("vector").mapInArrow(partial(_add_up, codebooks=codebooks), "entry long, totals array<long>")
        totals = F.array(*[F.sum(F.col("totals")[i]) for i in range(width + 1)])
        flat = codebooks.reshape(-1, width).copy()
        for entry, total in sums.groupBy("entry").agg(totals).collect():
            flat[entry] = np.array(total[:-1]) // total[-1]
        codebooks = flat.reshape(codebooks.shape)

    codes = whole.mapInArrow(partial(_encode, codebooks=codebooks), f"{typed}, code binary, error long")
    codes.write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    # A label may hold very many vectors, so each label's sum is dealt to several keys.
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumn("salt", salts)
    left = codes.withColumn("salt", F.pmod(F.xxhash64("id", "code"), F.lit(SALTS)).cast("int")).alias("c")
    same = F.col("c.label").eqNullSafe(F.col("s.label")) & (F.col("c.salt") == F.col("s.salt"))
    return left.join(sums.alias("s"), same).select("id", "c.label", "code", "error", "label_error"), codebooks
