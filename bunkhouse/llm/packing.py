"""Pack tokenised documents into windows of fixed length with little padding.

Overlong documents are first cut into full windows.  What remains of each
document is packed by best-fit decreasing: longest first, each into the open
window with the least room that still takes it, which a segment tree over the
remaining capacities finds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from string import punctuation
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PACK_TOKENS = 1 << 19
CACHED_WORDS = 400_000
CACHED_PARTS = 600_000


def ends_apart(stem: str) -> bool:
    """Whether punctuation after the stem is a piece of its own: none, or a letter or digit, is before it.

    Some letters end in a mark once they are normalised, and marks join punctuation.
    """
    last = stem[-1:]
    return not last or (last if last.isascii() else normalize("NFC", last).lower()[-1]).isalnum()


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree of their numbers."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += change
            at >>= 1

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least room of at least ``length``."""
        at = self.leaves + length
        while not self.counts[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at *= 2
            if not self.counts[at]:
                at += 1
        room = at - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece, by best-fit decreasing."""
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, opened = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = open_.tightest(length)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, windows[i] = found
        offsets[i] = capacity - room
        open_.add(room - length, int(windows[i]))
    return windows, offsets


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    For tokenizers that never join characters across white space: each
    different word is encoded once and kept, up to a fixed number of words.

    Where the tokenizer takes a run of Latin letters as one lower-case piece,
    which a few probes tell, such words go straight to its model; that skips
    the bookkeeping of character positions, most of the time of a full call.
    ASCII punctuation at a word's end is encoded apart where the tokenizer
    parts it too; every other word is encoded whole.
    """

    PROBES = ("a", "thinking", "Wörterbuch", "déjà", "IMPOSSIBLE", "señorita", "ß")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added_bytes = [token.encode() for token in self.added]
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        letters = [chr(c) for c in range(0x80, 0x250)]
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in letters})
        self.direct = all(self._letters(w.lower()) == self._whole(w) for w in self.PROBES)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.translate(self.spelling)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])

    def learn(self, words: set[bytes]) -> None:
        new = list(words - self.known.keys())
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known.clear()
            new = list(words)
        if len(self.parts) > CACHED_PARTS:
            self.parts.clear()
        if not new:
            return
        texts = b" ".join(new).decode("utf-8").split(" ")
        if not self.direct:
            self.known.update(zip(new, map(self._whole, texts), strict=True))
            return
        stems = [text.rstrip(punctuation) for text in texts]
        stems = [s if ends_apart(s) and not self._has_added(t) else t for t, s in zip(texts, stems, strict=True)]
        tails = [text[len(stem) :] for text, stem in zip(texts, stems, strict=True)]
        parts = self.parts
        for part in {*stems, *tails} - parts.keys():
            low = part.lower()
            latin = low.isascii() or max(low) < "\u0250"
            parts[part] = self._letters(low) if latin and low.isalpha() else self._whole(part)
        self.known.update((w, parts[s] + parts[t]) for w, s, t in zip(new, stems, tails, strict=True))

    def _has_added(self, text: str) -> bool:
        """Whether an added token, which is matched before anything else, may stand in the text."""
        low = text.lower()
        return any(token in low for token in self.added)

    def words(self, text: bytes) -> list[bytes]:
        """The text's words, A-Z as a-z where the tokenizer takes them as equal."""
        if not self.direct:
            return text.split()
        low = text.lower()
        return (text if any(token in low for token in self.added_bytes) else low).split()

    def encode(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))


def _pack(batches: Iterator[pa.RecordBatch], path: str | None, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = WordEncoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    end = np.array([end_id], "<u4").tobytes()
    first = TaskContext.get().partitionId() << 40
    pieces: list[tuple[int, int, bytes, int]] = []
    tokens = 0

    def packed() -> pa.RecordBatch:
        nonlocal first
        lengths = np.array([len(p[2]) // 4 for p in pieces], np.int64)
        windows, offsets = best_fit(lengths, window)
        columns = [[p[0] for p in pieces], [p[1] for p in pieces], lengths, [p[2] for p in pieces], [p[3] for p in pieces], windows + first, offsets]
        first += int(windows.max(initial=-1)) + 1
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            texts = [encoder.words(x or b"") for x in part.column(1).cast(pa.binary()).to_pylist()]
            encoder.learn(set().union(*texts))
            for doc_id, words in zip(part.column(0).to_pylist(), texts, strict=True):
                ids = encoder.encode(words) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    pieces.append((doc_id, start, ids[4 * start : 4 * (start + window)], total))
                tokens += total
                if tokens >= PACK_TOKENS:
                    yield packed()
                    pieces.clear()
                    tokens = 0
    if pieces:
        yield packed()


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokenizer_path: str | None = None,
    window: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Pieces of all documents: which tokens they hold and where they lie.

    A document's tokens are its text's and ``end_id``; NULL and empty texts have
    the end alone.  ``ids`` holds a piece's tokens as little-endian unsigned
    32-bit numbers, ``start`` the document's tokens before it; pieces lie in
    their sequence without gaps.  Each partition fills windows of its own, a
    few million tokens at a time, so no more than a window or two of each such
    part stay open.  Repeated rows are packed as often as they come.  Other
    columns of ``docs`` are not read.

    ``tokenizer_path`` is a ``tokenizers`` file that every executor can read,
    by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(partial(_pack, path=tokenizer_path, window=window, end_id=end_id), PIECE)
