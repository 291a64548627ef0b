"""Allow and block URLs by host and path rules, held in cascades of Bloom filters.

A cascade answers exactly for every key of a known universe.  Its first filter
holds the listed keys; the next one the keys of the universe that the first one
lets through by mistake; the next one the listed keys that this one catches by
mistake, and so on until nothing is left.  The level at which a key first fails
tells on which side it is.

The universe is every key that could match a rule for some URL of the corpus,
so URLs are judged without a join, from bits whose number follows the rules and
only the logarithm of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunkhouse.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


class Level(NamedTuple):
    """One Bloom filter: its bits as 64-bit words, its number of hashes, and its place in the cascade.

    The place seeds the hashes, so keys that one level can't tell apart differ in a later one.
    """

    words: list[int]
    hashes: int
    number: int

    def has(self, key: Column) -> Column:
        """Whether all of the key's bits are set."""
        size = 64 * len(self.words)
        table = F.lit(self.words)
        bits = (_bit(key, self.number, i, size) for i in range(self.hashes))
        return reduce(Column.__and__, (F.getbit(table[_word(b)], (b % 64).cast("int")) == 1 for b in bits))


def _bit(key: Column, level: int, number: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(number)), F.lit(size))


def _word(bit: Column) -> Column:
    return F.floor(bit / 64).cast("int")


def _level(keys: DataFrame, count: int, miss: float, number: int) -> Level:
    """A filter over column ``key`` that wrongly has other keys with chance ``miss``."""
    hashes = max(1, round(-math.log2(miss)))
    size = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
    bits = keys.select(F.explode(F.array(*[_bit(F.col("key"), number, i, size) for i in range(hashes)])).alias("bit"))
    words = bits.groupBy(_word(F.col("bit")).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")
    )
    table = [0] * (size // 64)
    for row in words.collect():
        table[row["word"]] = row["bits"]
    return Level(table, hashes, number)


def build_cascade(listed: DataFrame, others: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from those of ``others``.

    Both hold different keys in column ``key``, none of them in both.  The first
    level lets about as many others through as there are listed keys; later ones
    half of what is left.
    """
    ensure_checkpoint_dir(listed.sparkSession)
    inside, outside = listed.checkpoint(), others
    held, left, levels = inside.count(), others.count(), []
    while held:
        miss = 0.5 if levels else min(0.5, held / max(left, 1))
        levels.append(_level(inside, held, miss, len(levels)))
        outside = outside.where(levels[-1].has(F.col("key"))).checkpoint()
        inside, outside = outside, inside
        held, left = inside.count(), held
    return levels


def contains(levels: Sequence[Level], key: Column) -> Column:
    """Whether a key of the cascade's universe is listed."""
    found = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        found = F.when(~level.has(key), F.lit(number % 2 == 1)).otherwise(found)
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty for NULL and without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _candidates(shapes: Sequence[tuple[int, int]]) -> Column:
    """The URL's keys that a rule of one of the shapes could have, longest first.

    A shape is a number of host labels and of path characters.
    """
    labels = F.size(F.split("host", r"\."))
    keys = [
        F.when(
            (F.col("host") != "") & (labels >= n) & (F.length("path") >= size),
            F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, size)),
        )
        for n, size in shapes
    ]
    return F.reverse(F.array_sort(F.array_compact(F.array(*keys)), lambda a, b: F.length(a) - F.length(b)))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    Of all rules that fit a URL the longest decides and is named; a URL that no
    rule fits is not listed and gets ``default`` and a NULL rule.  Rule paths
    start with a slash.  Columns of ``pages`` with a result column's name are
    replaced.  An empty table or rule list gives default verdicts.
    """
    spark: SparkSession = pages.sparkSession
    host, path = url_parts(F.col(url_column))
    parts = pages.withColumns({"__host": host, "__path": path})
    parts = parts.drop(*({"host", "path", "rule", "verdict"} - {url_column})).withColumnsRenamed({"__host": "host", "__path": "path"})
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    if not shapes:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = parts.select(F.explode(_candidates(shapes)).alias("key")).distinct()
    cascades = {}
    for allow in (True, False):
        own = F.lit([rule.host + rule.path for rule in rules if rule.allow == allow]).cast("array<string>")
        listed = spark.range(1).select(F.explode(own).alias("key")).distinct()
        cascades[allow] = build_cascade(listed, universe.join(listed, "key", "left_anti"))
    allowed, blocked = (lambda key, c=cascades[a]: contains(c, key) for a in (True, False))
    fitting = F.filter("__keys", lambda key: allowed(key) | blocked(key))
    return (
        parts.withColumn("__keys", _candidates(shapes))
        .withColumn("rule", F.get(fitting, F.lit(0)))
        .withColumn("verdict", F.when(F.col("rule").isNull(), default).when(blocked(F.col("rule")), "block").otherwise("allow"))
        .drop("__keys")
    )
