"""Mix sources to target weights by systematic sampling.

A source's documents are put in a fixed order and each adds its expected number
of copies to a running sum.  One random offset per source shifts the sum, and a
document is emitted once for each whole number that its step crosses.  Of a few
evenly spread offsets the one is taken whose words come nearest to the target.
In a source of few documents one long text can make a large difference, so there
several orders are tried as well.

The order runs through blocks of bounded size, so a source of any size is
summed by many tasks.  Within a block documents are ordered by size, upwards
and downwards in turn, which keeps a source's emitted words near its target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bunkhouse.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 4_000
OFFSETS = 16
FEW_ROWS = 1_000
ORDERS = 16


def targets(sizes: Sequence[int], weights: Sequence[int], most_copies: int) -> list[Fraction]:
    """Share the total of ``sizes`` by weight, no share above ``most_copies`` times its size.

    What a capped source leaves is shared again among the others by weight.
    """
    shares = [Fraction(0)] * len(sizes)
    left, open_ = Fraction(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most_copies * sizes[i]]
        for i in full or open_:
            shares[i] = Fraction(most_copies * sizes[i]) if full else unit * weights[i]
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return shares


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[int] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    A document's size is its number of words; NULL and blank texts have none
    and get no copies only if the running sum passes them by, which costs no
    words.  Sources in code point order, NULL last, take the ``weights`` in
    turn; as the weights are given by source, the table of sources is small.
    Equal seeds give equal copies.  Columns of ``docs`` with a result column's
    name are replaced.  Rows that repeat an id are documents of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "__tie", F.xxhash64(text_column)
    )
    # What the choice of offsets needs of each document, so that texts are read only once more.
    facts = sized.select(*dict.fromkeys([id_column, source_column, "size", "__tie"])).checkpoint()
    found = facts.groupBy(F.col(source_column).alias("name")).agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda row: (row[0] is None, row[0] or ""))
    shares = targets([row[1] for row in found], [weights[i % len(weights)] for i in range(len(found))], most_copies)
    table = [
        (row[0], i, row[1], float(share), float(share / row[1]) if row[1] else 0.0, -(-row[2] // BLOCK_ROWS))
        for i, (row, share) in enumerate(zip(found, shares, strict=True))
    ]
    fields = "__name string, __no int, source_size long, target double, __rate double, __blocks int"
    sources = docs.sparkSession.createDataFrame(table, fields)
    orders = [ORDERS if row[2] <= FEW_ROWS else 1 for row in found]
    offsets = [[(random.Random(f"{seed}/{row[1]}").random() + k / OFFSETS) % 1 for k in range(OFFSETS)] for row in table]

    def ranked(rows: DataFrame, order: Column) -> DataFrame:
        """``rows`` with their source and their place in it, for each of the orders that ``order`` gives."""
        placed = (
            rows.join(F.broadcast(sources), F.col(source_column).eqNullSafe(F.col("__name")))
            .withColumn("__block", F.pmod(F.xxhash64(id_column, F.lit(seed)), F.col("__blocks")))
            .withColumn("__order", order)
            # Before the window, which then needs no other partitioning.
            .join(blocks, ["__no", "__block"])
        )
        by_size = F.when(F.col("__block") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
        place = F.when(F.col("__order") == 0, by_size).otherwise(F.xxhash64(id_column, "__order"))
        within = Window.partitionBy("__no", "__order", "__block").orderBy(place, id_column, "__tie")
        return placed.withColumn("__rank", F.row_number().over(within))

    blocks = (
        facts.join(F.broadcast(sources), F.col(source_column).eqNullSafe(F.col("__name")))
        .groupBy("__no", F.pmod(F.xxhash64(id_column, F.lit(seed)), F.col("__blocks")).alias("__block"))
        .agg(F.count("*").alias("__rows"))
    )
    earlier = Window.partitionBy("__no").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("__no", "__block", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))

    def of_source(values: list) -> Column:
        return F.lit(values or [0])[F.col("__no")]

    tried = F.lit(offsets or [[0.0] * OFFSETS])[F.col("__no")]
    sums = ranked(facts, F.explode(F.sequence(F.lit(0), of_source(orders) - 1))).groupBy("__no", "__order")
    sums = sums.agg(*[F.sum(F.col("size") * _copies(tried[k])) for k in range(OFFSETS)]).collect()
    best = {}
    for no, order, *taken in sums:
        best[no] = min([best.get(no, (float("inf"),)), *((abs(t - table[no][3]), order, offsets[no][k]) for k, t in enumerate(taken))])
    chosen = [best.get(no, (0, 0, 0.0)) for no in range(len(table))]
    taken = [c for c in ("source_size", "target", "copies") if c in docs.columns and c != source_column]
    mixed = ranked(sized.drop(*taken), of_source([order for _, order, _ in chosen]))
    return mixed.withColumn("copies", _copies(of_source([offset for *_, offset in chosen])).cast("int")).drop(
        "__name", "__no", "__rate", "__blocks", "__block", "__order", "__rank", "__before", "__tie"
    )


def _copies(offset: Column) -> Column:
    """Whole numbers that a document's step of the shifted running sum crosses."""
    rank = F.col("__before") + F.col("__rank")
    return F.floor(F.col("__rate") * rank + offset) - F.floor(F.col("__rate") * (rank - 1) + offset)
