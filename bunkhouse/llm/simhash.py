"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two fingerprints at most ``max_bits`` apart share a value within half that
distance of both.  So every fingerprint emits all values of its ball of half
the radius, equal values meet, and the colliding fingerprints are linked.

The values themselves are never shuffled.  They are dealt out by their first
bits: a fingerprint is sent once to each bucket its ball reaches, and the
bucket's task lists the values there.  The number of buckets follows the
number of fingerprints.  A bucket with too many values, as a large family of
similar texts gives, is dealt out again by further bits, so its work stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.components import connected_components
from bunkhouse.session import ensure_checkpoint_dir

SEED = 42
BUCKET_VALUES = 1 << 21
#: A bucket with so many times BUCKET_VALUES is dealt out again by so many further bits.
OVERFULL = 8
FURTHER_BITS = 6


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, hashed by XXH64; 0 without words.

    A bit is set when it is set in more than half of the shingle hashes.  A
    text with fewer words than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - size + 1], ends[size - 1 :] - 1
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        octets = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _print_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        prints = np.array([fingerprint(x.as_py(), shingle_words) for x in texts], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint's 64 bits as a long) of every row."""
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_print_batches, shingle_words=shingle_words), "id long, print long")


def flips(width: int, most: int) -> np.ndarray:
    """All masks over the lowest ``width`` bits with at most ``most`` bits set."""
    return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(width), n)], np.uint64)


def collisions(values: np.ndarray, spare: np.ndarray, width: int, limit: int) -> Iterator[np.ndarray]:
    """Pairs of positions whose balls share a value, as arrays of two columns.

    ``values`` are the lowest ``width`` bits, ``spare`` the flips each may still
    make.  When all variants together exceed ``limit``, they are taken in two
    halves by their highest bit, so memory stays bounded.  Of the positions that
    meet at one value each is paired with the first.
    """
    work = [(values, spare, np.arange(len(values)), width)]
    while work:
        values, spare, rows, width = work.pop()
        if len(rows) < 2:
            continue
        ball = [sum(comb(width, i) for i in range(n + 1)) for n in range(int(spare.max()) + 1)]
        if width and sum(ball[n] * int((spare == n).sum()) for n in range(len(ball))) > limit:
            top = np.uint64(1 << (width - 1))
            for half in (np.uint64(0), top):
                left = spare - ((values & top) != half)
                keep = left >= 0
                work.append((values[keep] & (top - np.uint64(1)), left[keep], rows[keep], width - 1))
            continue
        variants, owners = [], []
        for n in range(len(ball)):
            own = np.flatnonzero(spare == n)
            masks = flips(width, n)
            variants.append((values[own, None] ^ masks).ravel())
            owners.append(np.repeat(rows[own], len(masks)))
        variants, owners = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variants)
        variants, owners = variants[order], owners[order]
        new = np.concatenate([[True], variants[1:] != variants[:-1]])
        first = owners[np.flatnonzero(new)[np.cumsum(new) - 1]]
        met = ~new
        if met.any():
            yield np.unique(np.sort(np.stack([first[met], owners[met]], 1), 1), axis=0)


def _deal(rows: DataFrame, bits: int, radius: int) -> DataFrame:
    """Deal ``rows`` to all buckets of ``bits`` further bits that their spare flips reach."""
    mask = F.explode(F.lit(flips(bits, radius).astype(np.int64).tolist())).alias("mask")
    own = F.expr(f"shiftrightunsigned(shiftleft(print, bits), {64 - bits})")
    return rows.select("*", mask).where("bit_count(mask) <= spare").select(
        "node",
        "print",
        F.shiftleft("bucket", bits).bitwiseOR(own.bitwiseXOR(F.col("mask"))).alias("bucket"),
        (F.col("bits") + bits).alias("bits"),
        (F.col("spare") - F.bit_count("mask")).alias("spare"),
    )


def _deal_evenly(nodes: DataFrame, bits: int, radius: int) -> DataFrame:
    """Deal all nodes to buckets of ``bits`` bits, or more where a bucket would hold too many values."""
    start = [F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("bits"), F.lit(radius).alias("spare")]
    dealt, done = _deal(nodes.select("node", "print", *start), bits, radius), None
    while bits + FURTHER_BITS < 64:
        balls = F.lit([sum(comb(64 - bits, i) for i in range(n + 1)) for n in range(radius + 1)])
        values = dealt.groupBy("bucket").agg(F.sum(balls[F.col("spare")]).alias("values"))
        full = values.where(F.col("values") > OVERFULL * BUCKET_VALUES).select("bucket").checkpoint()
        if full.isEmpty():
            break
        rest = dealt.join(full, "bucket", "left_anti").select(dealt.columns)
        done = rest if done is None else done.unionByName(rest)
        dealt = _deal(dealt.join(full, "bucket", "left_semi"), FURTHER_BITS, radius).checkpoint()
        bits += FURTHER_BITS
    return dealt if done is None else done.unionByName(dealt)


def _link_bucket(table: pa.Table, max_bits: int) -> pa.Table:
    """Verified links of one bucket, thinned to the ones that join two groups."""
    nodes = table.column("node").to_numpy()
    prints = table.column("print").to_numpy().view(np.uint64)
    width = 64 - table.column("bits")[0].as_py()
    spare = table.column("spare").to_numpy().astype(np.int64)
    low = prints & np.uint64((1 << width) - 1)
    group = list(range(len(nodes)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    links = []
    for pairs in collisions(low, spare, width, BUCKET_VALUES * 2):
        near = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= max_bits
        for i, j in pairs[near].tolist():
            a, b = top(i), top(j)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((i, j))
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all prints within ``max_bits`` bits.

    ``nodes`` holds ``node`` and ``print``, each print once.  ``max_bits`` is
    even.  Pairs that only repeat a connection found in the same bucket are
    left out; the components are those of all pairs.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: balls have half that radius")
    radius = max_bits // 2
    values = nodes.count() * sum(comb(64, i) for i in range(radius + 1))
    bits = min(32, max(1, (values // BUCKET_VALUES).bit_length()))
    link = partial(_link_bucket, max_bits=max_bits)
    dealt = _deal_evenly(nodes, bits, radius)
    return dealt.groupBy("bits", "bucket").applyInArrow(lambda table: link(table), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``id``, ``print`` and ``component_id`` of every row.

    Rows whose fingerprints are at most ``max_bits`` apart are linked, and a
    component's id is the smallest row id in it.  Letters A-Z count as a-z.
    NULL, empty and blank texts have fingerprint 0 and are linked like any
    other; rows that repeat an id each get a result row.  Other columns of
    ``docs`` are not read.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("id").alias("node")).checkpoint()
    groups = connected_components(links(nodes, max_bits))
    known = nodes.join(groups, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(known, "print").select("id", "print", "component_id")
