"""Toxic texts by a convolutional classifier over hashed word embeddings.

A word is the sum of three learned vectors: of the whole word, of its first and
of its last letters, so inflected and joined words share what was learned.
Filters of several widths slide over the words; each keeps its highest value in
the text, so one phrase counts the same in a short and in a long text.

The model learns from every labelled text.  In each round all tasks start from the
same model, train it on their own texts and send what they changed; the mean of
these changes gives the next model.  Thresholds are calibrated on texts kept back
from training, by language, which is told from the text's own common words; scores
are shifted so that every language's threshold is the same score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bunkhouse.llm.sending import received, send
from bunkhouse.llm.words import SpanHasher, slices, split
from bunkhouse.session import run_dir, settings

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EDGE_BYTES = 4
PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"))

ROUNDS = 6
STEP_TEXTS = 64
#: A task with fewer texts would move the model too little in a round.
TASK_TEXTS = 8192
#: Logits are counted in bins of this width to find thresholds, up to the largest either way.
BIN, LARGEST = 1 / 64, 32

#: Spark drops texts without a label before it shuffles them to their labels.
LABELLED_FIRST = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}

#: Common words that tell the language of a text.
COMMON = {
    "en": "the and of to in is that for with was",
    "de": "der die und das den von zu mit sich nicht",
    "fr": "le la les et des du une est pour dans",
    "es": "el los las y que por con una del para",
}


@dataclass
class Model:
    """Trained arrays; ``shift`` holds one threshold logit per language and one for the rest."""

    words: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    base: np.ndarray
    shift: np.ndarray
    threshold: float


class Reader:
    """Turns texts into rows of embedding buckets, one row per word."""

    def __init__(self) -> None:
        self.hasher = SpanHasher()
        self.language = np.zeros(BUCKETS, np.int64)
        for number, common in enumerate(COMMON.values(), 1):
            self.language[self.read(pa.array([common]))[0][:, 0]] = number

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of whole word, first and last letters, and each text's first word."""
        data, starts, ends, firsts = split(texts)
        self.hasher.load(data)
        for _ in range(3):  # marks around a word are no part of it
            starts = starts + (PUNCTUATION[data[starts]] & (ends - starts > 1))
            ends = ends - (PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
        spans = [(starts, ends), (starts, np.minimum(ends, starts + EDGE_BYTES)), (np.maximum(starts, ends - EDGE_BYTES), ends)]
        buckets = np.empty((len(starts), 3), np.int32)
        for i, (a, b) in enumerate(spans):
            buckets[:, i] = (self.hasher.spans(a, b) + np.uint64(i << 62)) >> np.uint64(48)
        return buckets, firsts

    def languages(self, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The language with most common words in each text; the last number if none."""
        kinds = len(COMMON) + 1
        texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        counts = np.bincount(texts * kinds + self.language[buckets[:, 0]], minlength=(len(firsts) - 1) * kinds)
        counts = counts.reshape(-1, kinds)[:, 1:]
        return np.where(counts.any(axis=1), counts.argmax(axis=1), kinds - 1)


def _windows(model: Model, buckets: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word vectors, each text followed by empty ones, and every window's filter values."""
    widest = WIDTHS[-1]
    texts = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    places = np.arange(len(buckets)) + texts * widest
    vectors = np.zeros((len(buckets) + (len(firsts) - 1) * widest, SIZE), np.float32)
    vectors[places] = model.words[buckets[:, 0]] + model.words[buckets[:, 1]] + model.words[buckets[:, 2]]
    heads = firsts + np.arange(len(firsts)) * widest
    values = np.zeros((len(vectors), len(WIDTHS) * FILTERS), np.float32)
    for k, width in enumerate(WIDTHS):
        own = values[:, k * FILTERS : (k + 1) * FILTERS]
        for j in range(width):
            own[: len(vectors) - j] += vectors[j:] @ model.filters[k][j]
    return vectors, heads, values


def logits(model: Model, buckets: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """One value per text; above 0 the text is likelier toxic than not."""
    if len(firsts) < 2:
        return np.zeros(0)
    _, heads, values = _windows(model, buckets, firsts)
    edges = np.stack([heads[:-1], heads[1:] - WIDTHS[-1] + 1], 1).ravel()
    best = np.maximum.reduceat(values, edges, axis=0)[::2] + model.biases
    return np.maximum(best, 0) @ model.output + model.base


def _arrays(values: np.ndarray) -> list[np.ndarray]:
    """Word vectors, filters, biases, output and base as views of one table with ``SIZE`` columns."""
    wide = len(WIDTHS) * FILTERS
    shapes = [(BUCKETS, SIZE), *[(width, SIZE, FILTERS) for width in WIDTHS], (wide,), (wide,), (1,)]
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(values.reshape(-1), ends), shapes)]


def _model(values: np.ndarray, threshold: float) -> Model:
    words, *filters, biases, output, base = _arrays(values)
    return Model(words, filters, biases, output, base, np.zeros(len(COMMON) + 1), threshold)


def _labelled(batches: Iterator[pa.RecordBatch], reader: Reader) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets, first words and labels of some texts at a time."""
    for batch in batches:
        labels = batch.column(1).to_numpy()
        for a, b in slices(batch.column(0)):
            yield *reader.read(batch.column(0)[a:b]), labels[a:b]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of clean and of toxic texts with each bucket; the entry after the last bucket counts all texts."""
    seen = np.zeros((2, BUCKETS + 1), np.int64)
    for buckets, firsts, labels in _labelled(batches, Reader()):
        texts = np.repeat(np.arange(len(labels)), np.diff(firsts))
        found = np.unique(texts[:, None] * BUCKETS + buckets)
        np.add.at(seen, (labels[found // BUCKETS], found % BUCKETS), 1)
        seen[:, BUCKETS] += np.bincount(labels, minlength=2)
    entries = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_pydict({"entry": entries, "clean": seen[0, entries], "toxic": seen[1, entries]})


def _step(model: Model, scales: list[np.ndarray], read: list[np.ndarray], labels: np.ndarray) -> None:
    """Move the model towards the labels of a few texts."""
    arrays = [model.words, *model.filters, model.biases, model.output]

    def move(k: int, at, gradient: np.ndarray) -> None:
        scales[k][at] += gradient**2
        arrays[k][at] -= 0.05 * gradient / np.sqrt(scales[k][at])

    buckets, firsts = np.concatenate(read), np.cumsum([0, *map(len, read)])
    vectors, heads, values = _windows(model, buckets, firsts)
    ends = heads[1:] - WIDTHS[-1] + 1
    where = np.stack([values[a:b].argmax(axis=0) + a for a, b in zip(heads, ends)])
    best = np.take_along_axis(values, where, 0) + model.biases
    found = np.maximum(best, 0)
    error = 1 / (1 + np.exp(-(found @ model.output + model.base))) - labels
    back = error[:, None] * model.output * (best > 0) / len(labels)
    move(len(WIDTHS) + 2, slice(None), error @ found / len(labels))
    model.base -= 0.05 * error.mean()
    move(len(WIDTHS) + 1, slice(None), back.sum(0))
    pull = np.zeros_like(vectors)
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        gradient = np.zeros_like(model.filters[k])
        for j in range(width):
            gradient[j] = np.einsum("tfs,tf->sf", vectors[where[:, own] + j], back[:, own])
            np.add.at(pull, where[:, own] + j, back[:, own, None] * model.filters[k][j].T)
        move(1 + k, slice(None), gradient)
    places = np.arange(len(buckets)) + np.repeat(np.arange(len(labels)), np.diff(firsts)) * WIDTHS[-1]
    moved = np.flatnonzero(pull[places].any(axis=1))
    hit, inverse = np.unique(buckets[moved], return_inverse=True)
    total = np.zeros((len(hit), SIZE), np.float32)
    np.add.at(total, inverse.reshape(-1, 3), pull[places[moved], None])
    move(0, hit, total)


def _learn(batches: Iterator[pa.RecordBatch], state) -> Iterator[pa.RecordBatch]:
    """What one pass over the task's texts changes in the model and in the scales of its steps."""
    state = received(state)
    before, count, rng = state.copy(), 0, np.random.default_rng(0)
    model, scales = _model(state[0], 0.5), _arrays(state[1])
    for buckets, firsts, labels in _labelled(batches, Reader()):
        count += len(labels)
        order = rng.permutation(len(labels))
        for at in range(0, len(order), STEP_TEXTS):
            rows = order[at : at + STEP_TEXTS]
            _step(model, scales, [buckets[firsts[i] : firsts[i + 1]] for i in rows], labels[rows])
    changes = np.concatenate(list(state - before), axis=1)
    entries = np.flatnonzero(changes.any(axis=1))
    changes = pa.FixedSizeListArray.from_arrays(changes[entries].ravel(), 2 * SIZE).cast(pa.list_(pa.float32()))
    columns = [pa.array(entries), pa.array(np.full(len(entries), count)), changes]
    yield pa.RecordBatch.from_arrays(columns, names=["entry", "texts", "changes"])


def _count_logits(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Number of clean and of toxic texts by language and bin of their logits."""
    model, reader = received(model), Reader()
    bins = int(2 * LARGEST / BIN)
    seen = np.zeros((2, (len(COMMON) + 1) * bins), np.int64)
    for buckets, firsts, labels in _labelled(batches, reader):
        places = ((logits(model, buckets, firsts) + LARGEST) / BIN).clip(0, bins - 1).astype(np.int64)
        np.add.at(seen, (labels, reader.languages(buckets, firsts) * bins + places), 1)
    entries = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_pydict({"entry": entries, "clean": seen[0, entries], "toxic": seen[1, entries]})


def _threshold(seen: np.ndarray, default: float) -> float:
    """The cut between bins with fewest errors, midway in its gap; the default with few toxic texts."""
    clean, toxic = seen
    if toxic.sum() < 15 or not clean.any():
        return default
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    return float(best[len(best) // 2] * BIN - LARGEST)


def _totals(counts: DataFrame, size: int) -> np.ndarray:
    """Clean and toxic counts of all tasks by entry."""
    table = counts.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.zeros((2, size), np.int64)
    seen[:, table["entry"].to_numpy()] = table["clean"].to_numpy(), table["toxic"].to_numpy()
    return seen


def train(labelled: DataFrame, threshold: float, seed: int = 0) -> Model:
    """Fit on the rows of ``labelled`` that aren't ``kept_back`` and calibrate on those that are.

    The first vector component starts as the log-odds of a bucket to stand in
    toxic texts, so the filters find telling words at once.  Without texts of
    both labels every text scores below the threshold.
    """
    spark, rng = labelled.sparkSession, np.random.default_rng(seed)
    fit, rest = (labelled.where(F.col("kept_back") == kept).select("text", "label") for kept in (False, True))
    counts = "entry long, clean long, toxic long"
    seen = _totals(fit.mapInArrow(partial(_count), counts), BUCKETS + 1)
    size = BUCKETS * SIZE + sum(WIDTHS) * SIZE * FILTERS + 2 * len(WIDTHS) * FILTERS + 1
    state = np.zeros((2, -(-size // SIZE), SIZE), np.float32)
    state[1] = 1e-3
    model = _model(state[0], threshold)
    model.words[:] = rng.normal(0, 0.02, model.words.shape)
    for filters in model.filters:
        filters[:] = rng.normal(0, 0.2, filters.shape)
        filters[:, 0] = np.abs(filters[:, 0])
    model.output[:], model.base[:] = 0.3, -2
    texts = seen[:, BUCKETS]
    if not texts.all():
        return model
    seen = seen[:, :BUCKETS] + 1
    share = seen / texts[:, None]
    model.words[:, 0] = np.clip(np.log(share[1] / share[0]), -2, 4) * (seen.sum(0) > 6)

    fit = fit.coalesce(-(-int(texts.sum()) // TASK_TEXTS))
    weight = F.sum("texts")
    means = F.array(*[F.sum(F.col("changes")[i] * F.col("texts")) / weight for i in range(2 * SIZE)])
    for _ in range(ROUNDS):
        changes = fit.mapInArrow(partial(_learn, state=send(spark, state)), "entry long, texts long, changes array<float>")
        table = changes.groupBy("entry").agg(means.alias("mean")).toArrow()
        mean = table["mean"].combine_chunks().flatten().to_numpy().reshape(-1, 2, SIZE)
        state[:, table["entry"].to_numpy()] += mean.transpose(1, 0, 2).astype(np.float32)

    kinds = len(COMMON) + 1
    bins = int(2 * LARGEST / BIN)
    seen = _totals(rest.mapInArrow(partial(_count_logits, model=send(spark, model)), counts), kinds * bins)
    seen = seen.reshape(2, kinds, bins)
    common = _threshold(seen.sum(axis=1), 0.0)
    model.shift[:] = [_threshold(seen[:, language], common) for language in range(kinds)]
    return model


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model, reader = received(model), Reader()
    neutral = np.log(model.threshold / (1 - model.threshold))
    for batch in batches:
        scores = []
        for a, b in slices(batch.column(1)):
            buckets, firsts = reader.read(batch.column(1)[a:b])
            values = logits(model, buckets, firsts) - model.shift[reader.languages(buckets, firsts)] + neutral
            scores.append(1 / (1 + np.exp(-np.clip(values, -30, 30))))
        scores = np.concatenate(scores) if scores else np.zeros(0)
        columns = [batch.column(0), pa.array(scores, pa.float64()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "score", "row"][: len(columns)])


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    threshold: float = 0.3,
    with_rows: bool = False,
) -> DataFrame:
    """``id`` and ``score`` of every row, from 0 to 1; toxic texts reach ``threshold``.

    ``labelled`` holds ids and labels 0 or 1; NULL labels are passed over.  The model
    learns from all texts with a label; one in five, told by the id's hash, serves
    to set the thresholds.  Scores use the text alone, whole; NULL counts as empty.
    Repeated rows are scored each; other columns of ``docs`` are not read.
    ``with_rows`` adds the whole row of ``docs`` as ``row``, so that a score can
    be used without finding its document by an id that may be missing or repeated.
    """
    spark = docs.sparkSession
    known = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    folder = run_dir(spark, "toxicity")
    kept_back = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    with settings(spark, LABELLED_FIRST):
        # A shuffled join deals texts to tasks by the id's hash, so that all train on a like mix of them.
        chosen = texts.join(known.hint("merge"), "id").select("text", "label", kept_back.alias("kept_back"), F.xxhash64("id", "text").alias("place"))
        chosen.sortWithinPartitions("place").drop("place").write.parquet(folder)
    model = train(spark.read.schema("text string, label int, kept_back boolean").parquet(folder), threshold)
    score = partial(_score, model=send(spark, model))
    kind = f"id {docs.schema[id_column].dataType.simpleString()}, score double"
    if with_rows:
        texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.struct(*docs.columns).alias("row"))
        kind += f", row {texts.schema['row'].dataType.simpleString()}"
    return texts.mapInArrow(score, kind)
