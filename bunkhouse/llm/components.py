"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds pairs of 64-bit nodes in columns ``a`` and ``b``.  Returns
    ``node`` and ``component`` for every node of a pair of two different nodes.

    Each round ties all neighbours of a node to the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing changes.  Chains
    halve each round, so few rounds are needed; each round's links are stored
    as a reliable checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = (
            both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        ).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        pairs = (
            larger.join(low, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
