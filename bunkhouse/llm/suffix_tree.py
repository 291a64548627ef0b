"""Score texts by a probabilistic suffix tree of words learnt from a corpus.

A text is its lower-cased words and an end mark.  The tree's states are
contexts of up to DEPTH words.  The empty context has every word's own share of
the corpus, and one share for all unknown words.  A context of one word is always
tried, a longer one if each of its words is a kept one after the word before.  Of the
words seen after a context at least LEAST_COUNT times, those are kept that come so much
more often than after its shorter suffix that they gain LEAST_GAIN in log likelihood;
a context without any is no state.  What a state's kept words leave is shared out
as its suffix shares it.  So each word's chance comes from the longest suffix of the
text before it that is a state, and the chances of all words add up to one.

Both limits are fixed counts, so the tree grows with the corpus.  It is a table
that no task holds whole.  Taking logarithms makes a text's score a sum of one
term for each of its words, pairs and so on that the tree knows.  Tasks hold the
terms used most, a bounded number, and a bit map that tells what else may be in the table;
only that is joined.

A sequence of words is known by the hash of two shorter ones: all but its last word,
which is the context, and all but its first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bunkhouse.llm.membership import bit_map, may_hold
from bunkhouse.llm.sending import batches_of, received, send
from bunkhouse.llm.words import FACTOR, SpanHasher, mixed, slices, split
from bunkhouse.session import run_dir

DEPTH = 3
LEAST_COUNT = 4
LEAST_GAIN = 10.0
DISCOUNT = 0.75
END = np.uint64(1)
BLOCK_TOKENS = 1 << 20
OWNER_TOKENS = 1 << 21
HELD_BITS = 20
BATCH_SIZE = "8m"
COUNTED = "length int, key long, context long, shorter long, n long"


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of the sequence with these two parts."""
    return mixed(context * np.uint64(FACTOR) + shorter)


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys side by side, and where in it each key starts."""
    order = np.argsort(keys)
    keys = keys[order]
    return order, np.flatnonzero(np.diff(keys, prepend=~keys[:1]))


def tokens(texts: pa.Array, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the words and end mark of all texts, each one's text, and its place there."""
    data, starts, ends, firsts = split(texts)
    hasher.load(data)
    sizes = np.diff(firsts) + 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    last = np.cumsum(sizes)
    keys = np.full(len(owner), END)
    is_word = np.ones(len(owner), bool)
    is_word[last - 1] = False
    keys[is_word] = hasher.spans(starts, ends)
    return keys, owner, np.arange(len(owner)) - (last - sizes)[owner]


def _count(batches: Iterator[pa.RecordBatch], lengths: range, owner_bits: int, pairs) -> Iterator[pa.RecordBatch]:
    """Counts of the word sequences of the given lengths, as lists for the owner of each context.

    Sequences of three words and more count only where ``pairs``, a bit map, may hold all pairs of their context.
    """
    hasher = SpanHasher()
    marks = np.frombuffer(pairs.value, np.uint8) if pairs else None
    held: dict[int, list] = {length: [] for length in lengths}

    def lists() -> Iterator[pa.RecordBatch]:
        for length, parts in held.items():
            context, shorter = (np.concatenate(x) for x in zip(*parts, strict=True))
            parts.clear()
            order, first = groups(shorter if length == 1 else joined(context, shorter))
            counts = np.diff(first, append=len(order))
            order = order[first]
            context, shorter = context[order], shorter[order]
            # Equal contexts side by side take little room in a shuffle.
            dealt = shorter if length == 1 else context
            order = np.argsort(dealt)
            cuts = np.searchsorted(dealt[order], np.arange(1, 1 << owner_bits, dtype=np.uint64) << np.uint64(64 - owner_bits))
            columns = [[x[o].tobytes() for o in np.split(order, cuts)] for x in (context, shorter, counts.astype("<u4"))]
            yield pa.RecordBatch.from_pydict(
                {
                    "length": pa.array([length] * (1 << owner_bits), pa.int32()),
                    "owner": pa.array(range(1 << owner_bits), pa.int32()),
                    **{name: pa.array(c, pa.binary()) for name, c in zip(("context", "shorter", "n"), columns, strict=True)},
                }
            )

    size = 0
    for batch in batches:
        for a, b in slices(batch.column(0)):
            keys, _, place = tokens(batch.column(0)[a:b], hasher)
            size += len(keys)
            tried = np.ones(len(keys), bool)
            for length in range(1, lengths.stop):
                context = np.zeros(len(keys), np.uint64) if length == 1 else np.roll(keys, 1)
                if length == 3:
                    # Whether the pair that ends before each word is a kept one.
                    linked = np.zeros(len(keys), bool)
                    linked[may_hold(marks, keys) + 1 - len(keys)] = True
                if length > 2:
                    tried = linked & np.roll(tried, 1)
                if length in held:
                    at = np.flatnonzero(tried & (place >= length - 1))
                    held[length].append((context[at], keys[at]))
                keys = keys if length == 1 else joined(context, keys)
            if size >= BLOCK_TOKENS:
                yield from lists()
                size = 0
    if size:
        yield from lists()


def _add_up(table: pa.Table) -> pa.Table:
    """The owner's sequences with their counts in the whole corpus."""
    length = table.column("length")[0].as_py()
    parts = [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("context", "u8"), ("shorter", "u8"), ("n", "<u4"))]
    context, shorter, counts = parts
    keys = shorter if length == 1 else joined(context, shorter)
    order, first = groups(keys)
    sums = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    kept = np.flatnonzero(sums >= (1 if length == 1 else LEAST_COUNT))
    at = order[first[kept]]
    columns = [pa.array(x[at].view(np.int64)) for x in (keys, context, shorter)]
    lengths = pa.array(np.full(len(at), length, np.int32))
    return pa.table([lengths, *columns, pa.array(sums[kept])], names=["length", "key", "context", "shorter", "n"])


def _next_states(counted: DataFrame, known: DataFrame, pairs: bool) -> DataFrame:
    """Sequences one word longer than ``known`` with ``log_chance`` of their last word after the others.

    ``term`` is what a kept word adds to the score given by the shorter suffix, and
    ``left`` the share, as a logarithm, that the context leaves to its suffix.  ``linked``
    are the sequences that may be contexts themselves.
    """
    contexts = known.where("linked").select(F.col("key").alias("context"), F.col("n").alias("total"))
    shorter = known.select(F.col("key").alias("shorter"), F.col("log_chance").alias("log_before"), "linked")
    share = F.col("n") / F.col("total")
    rows = (
        counted.join(shorter, "shorter")
        .join(contexts, "context")
        .withColumn("kept", F.col("n") * (F.log(share) - F.col("log_before") * float(np.log(10))) >= LEAST_GAIN)
        .withColumn("own", F.when(F.col("kept"), (F.col("n") - DISCOUNT) / F.col("total")).otherwise(0.0))
    )
    left = F.log10(1 - F.sum("own").over(Window.partitionBy("context")))
    both = F.log10(F.col("own") + F.pow(F.lit(10.0), F.col("left") + F.col("log_before")))
    return rows.withColumn("left", left).select(
        "key", "context", "n", (F.col("linked") & (F.col("kept") | ~F.lit(pairs))).alias("linked"), "left", both.alias("log_chance"),
        F.when(F.col("kept"), both - F.col("left") - F.col("log_before")).otherwise(0.0).alias("term"),
    )


def grow(training: DataFrame, folder: str, depth: int = DEPTH) -> tuple[DataFrame, int, int]:
    """The tree learnt from a column of texts, with the number of all tokens and of different ones.

    It has ``key``, ``n``, ``length`` and ``term`` of every word and of every longer
    sequence that changes a score.
    """
    spark = training.sparkSession
    sizes = training.select(F.sum(F.octet_length(training.columns[0]))).first()[0] or 0
    owner_bits = (sizes // (6 * OWNER_TOKENS)).bit_length()

    def count(lengths: range, pairs=None) -> DataFrame:
        lists = training.mapInArrow(
            partial(_count, lengths=lengths, owner_bits=owner_bits, pairs=pairs),
            "length int, owner int, context binary, shorter binary, n binary",
        )
        path = f"{folder}/counts-{lengths.start}"
        add_up = partial(_add_up)
        lists.groupBy("length", "owner").applyInArrow(lambda table: add_up(table), COUNTED).write.parquet(path)
        return spark.read.schema(COUNTED).parquet(path)

    counts = count(range(1, 3))
    words = counts.where("length = 1")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = words.select(
        "key", "n", F.lit(True).alias("linked"), F.lit(0.0).alias("term"),
        (F.log10(F.col("n") + 1) - float(np.log10(total + different + 1))).alias("log_chance"),
    )
    levels = []
    for length in range(2, depth + 2):
        if length == 3:
            pairs = known.where("linked").select("key")
            counts = count(range(3, depth + 2), spark.sparkContext.broadcast(bit_map(pairs, pairs.count())))
        path = f"{folder}/states-{length}"
        _next_states(counts.where(F.col("length") == length), known, length == 2).write.parquet(path)
        states = spark.read.parquet(path)
        left = states.groupBy(F.col("context").alias("key")).agg(F.max("left").alias("rest"))
        levels.append(_terms(known, left, length - 1))
        known = states.drop("context", "left")
    levels.append(_terms(known, None, depth + 1))
    path = f"{folder}/tree"
    reduce(DataFrame.unionByName, levels).write.parquet(path)
    return spark.read.parquet(path), total, different


def _terms(known: DataFrame, left: DataFrame | None, length: int) -> DataFrame:
    """Each sequence's own term, with what it leaves as the context of the next word."""
    term = F.col("term")
    if left is not None:
        known, term = known.join(left, "key", "left"), term + F.coalesce("rest", F.lit(0.0))
    rows = known.select("key", "n", F.lit(length).alias("length"), term.alias("term"))
    return rows if length == 1 else rows.where("term <> 0")


def _most_used(tree: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts and terms of the sequences that occur most, each at the slot of its key's first bits."""
    grade = F.floor(8 * F.log2("n"))
    held, least = 0, 1 << 20
    for row in tree.groupBy(grade.alias("grade")).count().orderBy(F.desc("grade")).collect():
        held += row["count"]
        if held > 1 << HELD_BITS - 1:
            break
        least = row["grade"]
    common = tree.where(grade >= least).select("key", "n", "term").toArrow().sort_by("n")
    found = common.column("key").to_numpy().view(np.uint64)
    slots = (found >> np.uint64(64 - HELD_BITS)).astype(np.int64)
    keys, counts, terms = (np.zeros(1 << HELD_BITS, kind) for kind in (np.uint64, np.int64, np.float64))
    # Of several in one slot the last, which occurs most, stays.
    last = len(slots) - 1 - np.unique(slots[::-1], return_index=True)[1]
    keys[slots[last]] = found[last]
    counts[slots[last]] = common.column("n").to_numpy()[last]
    terms[slots[last]] = common.column("term").to_numpy()[last]
    return keys, counts, terms


def _score(batches: Iterator[pa.RecordBatch], shared, marks, depth: int) -> Iterator[pa.RecordBatch]:
    """One row per text, and one per sequence of it that only the table may know."""
    held, counts, terms = received(shared)
    marks = np.frombuffer(marks.value, np.uint8)
    hasher = SpanHasher()
    first = TaskContext.get().partitionId() << 40
    for batch in batches:
        for a, b in slices(batch.column(1)):
            ids, texts = batch.column(0)[a:b], batch.column(1)[a:b]
            keys, owner, place = tokens(texts, hasher)
            rows = np.arange(first, first + len(texts))
            first += len(texts)
            sums = {c: np.zeros(len(texts)) for c in ("n_known", "logs", "more")}
            open_rows, open_keys = [rows], [mixed(rows.view(np.uint64))]
            for length in range(1, depth + 2):
                keys = keys if length == 1 else joined(np.roll(keys, 1), keys)
                at = np.flatnonzero(place >= length - 1)
                at = at[may_hold(marks, keys[at])]
                slot = (keys[at] >> np.uint64(64 - HELD_BITS)).astype(np.int64)
                near = held[slot] == keys[at]
                open_rows.append(rows[owner[at[~near]]])
                open_keys.append(keys[at[~near]])
                at, slot = owner[at[near]], slot[near]
                sums["more"] += np.bincount(at, terms[slot], len(texts))
                if length == 1:
                    sums["n_known"] += np.bincount(at, minlength=len(texts))
                    sums["logs"] += np.bincount(at, np.log10(counts[slot] + 1.0), len(texts))
            sums["n_known"] = sums["n_known"].astype(np.int64)
            rest = sum(map(len, open_rows)) - len(texts)
            sizes = np.bincount(owner, minlength=len(texts))
            found = pa.StructArray.from_arrays([ids, *map(pa.array, (sizes, *sums.values()))], ["id", "n_tokens", *sums])
            columns = {
                "row": pa.array(np.concatenate(open_rows)),
                "key": pa.array(np.concatenate(open_keys).view(np.int64)),
                "text": pa.concat_arrays([found, pa.nulls(rest, found.type)]),
            }
            yield pa.RecordBatch.from_pydict(columns)


def score_texts(
    docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text", depth: int = DEPTH
) -> DataFrame:
    """``id``, token counts, ``base_score`` and ``score`` of every row of ``docs``.

    ``score`` is the log10 probability of the whole text under the tree learnt
    from ``training``, with contexts of up to ``depth`` words; ``base_score`` adds up its words
    and end by their own add-one probability.  ``n_known`` tokens occur in ``training``,
    which has ``train_tokens``.

    NULL and blank texts have the end only.  Repeated rows are scored each.
    Without training texts there is one chance for all tokens, which is 1.  Other columns are not
    read.  The scores are stored in the session's shared folder, so that texts reach
    tasks in batches of bounded size whatever the caller does with the result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "suffix-tree")
    with batches_of(spark, BATCH_SIZE):
        tree, total, different = grow(training.select(text_column), folder, depth)
        rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        _scores(rows, tree, total, different, depth).write.parquet(f"{folder}/scores")
    return spark.read.parquet(f"{folder}/scores")


def _scores(rows: DataFrame, tree: DataFrame, total: int, different: int, depth: int) -> DataFrame:
    """The columns of :func:`score_texts` for ``id`` and ``text`` of each row."""
    spark = rows.sparkSession
    marks = spark.sparkContext.broadcast(bit_map(tree.select("key"), tree.count()))
    shared = send(spark, _most_used(tree))
    scored = rows.mapInArrow(
        partial(_score, shared=shared, marks=marks, depth=depth),
        "row long, key long, text struct<id: long, n_tokens: long, n_known: long, logs: double, more: double>",
    )
    terms = tree.select("key", "term", F.when(F.col("length") == 1, F.log10(F.col("n") + 1)).alias("log"))
    single = F.max("text.n_tokens") * float(np.log10(total + different + 1))
    base = F.sum(F.coalesce("text.logs", "log", F.lit(0.0))) - single
    return (
        scored.join(terms, "key", "left")
        .groupBy("row")
        .agg(
            F.max("text.id").alias("id"),
            F.max("text.n_tokens").alias("n_tokens"),
            (F.max("text.n_known") + F.count("log")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            base.alias("base_score"),
            (base + F.sum(F.coalesce("text.more", "term", F.lit(0.0)))).alias("score"),
        )
        .drop("row")
    )
