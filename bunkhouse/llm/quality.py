"""Reject documents whose text statistics are outliers for their language and source.

Each text gives a vector of transformed statistics.  For every language and
source the minimum-covariance-determinant estimate finds the centre and spread
of the tightest large part of its documents: starting from a plain and from a
median-based estimate, it repeatedly keeps the documents nearest to the centre
and estimates anew, and takes the start that ends with the smaller determinant.
A document is rejected when its Mahalanobis distance from that centre is beyond
a fixed quantile.  Junk that is common in a source therefore doesn't widen what
counts as normal there.

Everything is built from DataFrame functions.  Distances are ranked by counting
them in fine steps, so a group of any size is never sorted or collected.  What is
known of a group meets its documents in several parts, so a group that holds most of
the documents is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bunkhouse.session import ensure_checkpoint_dir

BLANK = r"[\x20\x09-\x0D]+"
#: Share of a group's documents that must lie within the estimate.
CORE = 0.6
STEPS = 3
SALTS = 32
LEAST_ROWS = 60
#: Squared distances: the median and the 0.999 quantile of chi-squared with five degrees of freedom.
#: A kept document has the latter at most.
MEDIAN, CUTOFF = 4.351, 20.515
#: Spread, in thousandths, that every statistic may always have: well under its range by the
#: root of CUTOFF, so that each can reject a document on its own.
FLOORS = (300, 40, 150, 110, 60)
SIZE = len(FLOORS)
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts of the whole text.

    Three-word windows are compared by 64-bit hashes.  NULL has no words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words, windows, ordered, places = (F.col(f"__{c}") for c in ("words", "windows", "ordered", "places"))
    last = F.size(ordered) - 1
    is_repeat = lambda i: (
        ((i > 0) & (ordered[F.greatest(i - 1, F.lit(0))]["h"] == ordered[i]["h"]))
        | ((i < last) & (ordered[F.least(i + 1, last)]["h"] == ordered[i]["h"]))
    )
    gaps = F.transform(F.sequence(F.lit(1), F.size(places) - 1), lambda i: F.least(places[i] - places[i - 1], F.lit(3)))
    return (
        docs.withColumn("__words", F.array_remove(F.split(text, BLANK), ""))
        .withColumn("__lines", lines)
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("word_chars", F.length(F.array_join(words, "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withColumn("n_capitals", F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn(
            "__windows",
            F.when(
                F.size(words) > 3,
                F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
            ),
        )
        .withColumn(
            "__ordered",
            F.when(
                F.size(F.array_distinct(windows)) < F.size(windows),
                F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
            ),
        )
        .withColumn(
            "__places",
            F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), last), is_repeat), lambda i: ordered[i]["at"])),
        )
        .withColumn(
            "n_repeat_words",
            F.when(places.isNull(), 0).otherwise(F.aggregate(gaps, F.lit(3), lambda a, b: a + b)).cast("long"),
        )
        .drop("__words", "__lines", "__windows", "__ordered", "__places")
    )


def _vector() -> list[Column]:
    """Mean word length and the roots of four shares, in thousandths.

    Sums of whole numbers are exact, so estimates don't depend on the order of
    rows.
    """
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    values = [
        F.least(F.col("word_chars") / F.greatest("n_words", F.lit(1)), F.lit(50.0)),
        share("n_symbols", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_capitals", "word_chars"),
    ]
    return [F.round(1000 * v).cast("double").alias(f"x{i}") for i, v in enumerate(values)]


def _meet(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows``, which have a ``salt``, with a table of one row per group."""
    salted = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(salted, [*keys, "salt"], how)


def _quantile(rows: DataFrame, keys: list[str], value: str, share: float) -> DataFrame:
    """Per group the smallest ``value`` that ``share`` of its rows don't exceed.

    ``value`` is a whole number of a bounded range, so a group has few of them.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("__n"))
    group = Window.partitionBy(*keys)
    reached = F.sum("__n").over(group.orderBy(value)) >= share * F.sum("__n").over(group)
    return counts.select(*keys, F.col(value).alias("__v"), reached.alias("__r")).where("__r").groupBy(*keys).agg(F.min("__v").alias("most"))


def _inverted(spread: DataFrame, keys: list[str]) -> DataFrame:
    """Replace covariances ``c_i_j`` by their inverse and add ``det``, the log determinant.

    Sweeps one row of the symmetric matrix after the other.
    """
    name = lambda i, j: f"c_{min(i, j)}_{max(i, j)}"
    centre = [f"m{i}" for i in range(SIZE)]
    spread = spread.withColumn("det", F.lit(0.0))
    for k in range(SIZE):
        pivot = F.col(name(k, k))
        swept = []
        for i, j in PAIRS:
            own = F.col(name(i, j))
            if i == j == k:
                value = -1 / pivot
            elif k in (i, j):
                value = own / pivot
            else:
                value = own - F.col(name(i, k)) * F.col(name(k, j)) / pivot
            swept.append(value.alias(name(i, j)))
        spread = spread.select(*keys, *centre, *swept, (F.col("det") + F.log(pivot)).alias("det"))
    return spread.select(*keys, *centre, *[(-F.col(name(i, j))).alias(name(i, j)) for i, j in PAIRS], "det")


def _estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and inverse covariance of each group's vectors."""
    x = [F.col(f"x{i}") for i in range(SIZE)]
    sums = rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.sum(x[i]).alias(f"s{i}") for i in range(SIZE)],
        *[F.sum(x[i] * x[j]).alias(f"s_{i}_{j}") for i, j in PAIRS],
    )
    mean = [F.col(f"s{i}") / F.col("n") for i in range(SIZE)]
    spread = [
        (F.col(f"s_{i}_{j}") / F.col("n") - mean[i] * mean[j] + (FLOORS[i] ** 2 if i == j else 0)).alias(f"c_{i}_{j}")
        for i, j in PAIRS
    ]
    return _inverted(sums.select(*keys, *[m.alias(f"m{i}") for i, m in enumerate(mean)], *spread), keys)


def _median_start(rows: DataFrame) -> DataFrame:
    """Per group the medians and, as spread, the median deviations from them."""
    tall = rows.select("group", "salt", F.posexplode(F.array(*[F.col(f"x{i}") for i in range(SIZE)])).alias("i", "x"))
    middle = _quantile(tall, ["group", "i"], "x", 0.5).withColumnRenamed("most", "m")
    off = _meet(tall, middle, ["group", "i"]).select("group", "i", F.abs(F.col("x") - F.col("m")).alias("off"))
    both = middle.join(_quantile(off, ["group", "i"], "off", 0.5), ["group", "i"]).groupBy("group")
    at = lambda i, c: F.max(F.when(F.col("i") == i, F.col(c)))
    wide = both.agg(
        *[at(i, "m").alias(f"m{i}") for i in range(SIZE)],
        *[
            (F.pow(1.4826 * at(i, "most"), F.lit(2)) + FLOORS[i] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
            for i, j in PAIRS
        ],
    )
    return _inverted(wide, ["group"])


def _distant(rows: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with ``d``, the squared Mahalanobis distance, and ``step``, its place on a fine scale."""
    off = [F.col(f"x{i}") - F.col(f"m{i}") for i in range(SIZE)]
    d = sum((1 if i == j else 2) * F.col(f"c_{i}_{j}") * off[i] * off[j] for i, j in PAIRS)
    drop = [f"m{i}" for i in range(SIZE)] + [f"c_{i}_{j}" for i, j in PAIRS] + ["det"]
    return (
        _meet(rows, estimates, keys)
        .withColumn("d", F.greatest(d, F.lit(0.0)))
        .withColumn("step", F.floor(200 * F.log1p("d")))
        .drop(*drop)
    )


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """``id``, the text statistics, ``base_failed``, ``distance`` and ``kept`` of every row.

    Texts under 50 words, and those with more than half of their words in
    repeated three-word windows, fail at once and take no part in estimates.
    The others are kept unless they are outliers.  NULL languages and sources
    are groups of their own; groups under LEAST_ROWS rows are judged together.
    Rows that repeat an id are judged each.  Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = (
        text_statistics(
            docs.select(
                F.col(id_column).alias("id"),
                F.col(text_column).alias("text"),
                F.to_json(F.struct(F.col(language_column).alias("l"), F.col(source_column).alias("s"))).alias("own"),
            )
        )
        .drop("text")
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
        .select("*", *_vector())
        .checkpoint()
    )
    sizes = found.groupBy("own").agg(F.count_if(~F.col("base_failed")).alias("n"))
    groups = sizes.select("own", F.when(F.col("n") >= LEAST_ROWS, F.col("own")).otherwise("").alias("group"))
    placed = _meet(found, groups, ["own"])
    rows = placed.where("not base_failed").select("group", "salt", *[f"x{i}" for i in range(SIZE)]).checkpoint()

    estimates = (
        _estimate(rows, ["group"]).withColumn("start", F.lit(0))
        .unionByName(_median_start(rows).withColumn("start", F.lit(1)))
        .checkpoint()
    )
    keys = ["group", "start"]
    started = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for _ in range(STEPS):
        near = _distant(started, estimates, keys)
        core = _meet(near, _quantile(near, keys, "step", CORE), keys).where("step <= most")
        estimates = _estimate(core, keys).checkpoint()
    best = estimates.groupBy("group").agg(F.min_by("start", F.struct("det", "start")).alias("start"))
    chosen = estimates.join(best, keys).drop("start")
    middle = _quantile(_distant(rows, chosen, ["group"]), ["group"], "step", 0.5)
    scale = middle.select("group", F.least(F.lit(1.0), MEDIAN / F.expm1((F.col("most") + 1) / 200)).alias("scale"))
    judged = _meet(placed, chosen.select("group"), ["group"], "left_anti").select(found.columns)
    judged = judged.withColumn("distance", F.lit(None).cast("double")).unionByName(
        _meet(_distant(placed, chosen, ["group"]), scale, ["group"]).select(*found.columns, (F.col("d") * F.col("scale")).alias("distance"))
    )
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.withColumn("kept", kept).drop("own", "salt", *[f"x{i}" for i in range(SIZE)])
