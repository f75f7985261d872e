"""Quality rules: fixed limits, and robust multivariate outliers per language and source.

Each text is reduced to a few counts. Documents that are too short or mostly
repetition fail outright. For the others the counts become a vector of
log-scaled shares, and each language and source gets a minimum covariance
determinant (MCD) estimate: the centre and scatter of its most central three
quarters, found by concentration steps (estimate, measure distances, keep the
nearest, estimate again). Junk cannot pull this estimate towards itself. A
document whose Mahalanobis distance is beyond the cut is rejected.

Everything is a DataFrame expression; per group only sums are shuffled, so a
source that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.operators.joins import bounded
from shardstream.session import run_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# The share of each group that the estimate rests on.
CORE = 0.75
STEPS = 4
# Groups with fewer documents share an estimate with their language's others, then with all others, then with all documents.
MIN_GROUP = 100
# Squared distance beyond which a document is rejected.
CUT = 25.0

_WORD_BREAK = r"[\x20\x09-\x0D]+"
_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Each feature and the least standard deviation it is credited with: smaller
# differences are no sign of junk, even in a source whose documents are all alike.
FEATURES = {"x_length": 1.0, "x_word": 0.12, "x_symbols": 0.35, "x_lines": 1.5, "x_repeats": 1.5, "x_capitals": 0.35}
_N = len(FEATURES)
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _word_counts(text: Column) -> Column:
    """The number of words, and of words in three-word windows that occur more than once."""
    hashes = F.transform(F.filter(F.split(text, _WORD_BREAK), lambda w: w != ""), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        whole = F.slice(h, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0)))
        return F.sort_array(F.transform(whole, lambda x, i: F.struct(F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)).alias("w"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        twice = F.filter(s, lambda e, k: (e.w == F.get(s, k + 1).w) | (e.w == F.get(s, k - 1).w))
        return F.sort_array(F.transform(twice, lambda e: e.i))

    def covered(p: Column) -> Column:
        new = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1), x + 3) - x))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    return _let(
        hashes,
        lambda h: F.struct(F.size(h).alias("n"), _let(windows(h), lambda s: _let(repeated(s), covered)).alias("repeated")),
    )


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts, ``base_failed`` and the feature columns to ``docs`` (``text``)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    out = docs.withColumns(
        {
            "__words": _word_counts(text),
            "__lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))),
            "word_chars": _without(text, _SPACE).cast("long"),
            "n_symbols": (F.length(text) - _without(text, _SYMBOLS)).cast("long"),
            "__capitals": F.length(text) - _without(text, _CAPITALS),
        }
    ).withColumns(
        {
            "n_words": F.col("__words.n").cast("long"),
            "n_repeat_words": F.col("__words.repeated").cast("long"),
            "n_dup_lines": F.col("__lines.dup").cast("long"),
        }
    )
    percent = lambda part, whole: F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return out.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "x_length": F.log1p("n_words"),
            "x_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            "x_symbols": percent("n_symbols", "word_chars"),
            "x_lines": percent("n_dup_lines", "__lines.n"),
            "x_repeats": percent("n_repeat_words", "n_words"),
            "x_capitals": percent("__capitals", "word_chars"),
        }
    ).drop("__words", "__lines", "__capitals")


def _chi_squared_below(x: float, df: int) -> float:
    """The chi-squared distribution function for an even number of degrees."""
    term = total = math.exp(-x / 2)
    for k in range(1, df // 2):
        term *= x / 2 / k
        total += term
    return 1 - total


def _consistency(core: float) -> float:
    """What the scatter of the central ``core`` is multiplied by to be that of all rows, if they are normal."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_squared_below(mid, _N) < core else (low, mid)
    return core / _chi_squared_below(low, _N + 2)


def _with_inverse_root(groups: DataFrame) -> DataFrame:
    """From each group's scatter ``c_i_j``, the inverse ``r_i_j`` of its Cholesky factor.

    Entries that don't need each other are added together, which keeps the plan short.
    """
    zero = F.lit(0.0)
    for j in range(_N):
        rest = {i: F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), zero) for i in range(j, _N)}
        groups = groups.withColumn(f"l_{j}_{j}", F.sqrt(F.greatest(rest.pop(j), F.lit(1e-9))))
        groups = groups.withColumns({f"l_{i}_{j}": r / F.col(f"l_{j}_{j}") for i, r in rest.items()}) if rest else groups
    groups = groups.withColumns({f"r_{i}_{i}": 1 / F.col(f"l_{i}_{i}") for i in range(_N)})
    for gap in range(1, _N):
        rest = {(j + gap, j): sum((F.col(f"l_{j + gap}_{k}") * F.col(f"r_{k}_{j}") for k in range(j, j + gap)), zero) for j in range(_N - gap)}
        groups = groups.withColumns({f"r_{i}_{j}": -r / F.col(f"l_{i}_{i}") for (i, j), r in rest.items()})
    return groups


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's estimate."""
    gap = [F.col(x) - F.col(f"m_{i}") for i, x in enumerate(FEATURES)]
    return sum((F.pow(sum((F.col(f"r_{i}_{j}") * gap[j] for j in range(i + 1)), F.lit(0.0)), 2) for i in range(_N)), F.lit(0.0))


_ESTIMATE = [f"m_{i}" for i in range(_N)] + [f"r_{i}_{j}" for i in range(_N) for j in range(i + 1)]


def _estimate(rows: DataFrame, scale: float) -> DataFrame:
    """Centre and scatter of each group's rows."""
    names = list(FEATURES)
    sums = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(names)]
    sums += [
        (F.covar_pop(names[i], names[j]) * scale + (FEATURES[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
        for i in range(_N) for j in range(i + 1)
    ]
    return _with_inverse_root(rows.groupBy("group").agg(*sums)).select("group", *_ESTIMATE)


def _groups(docs: DataFrame, min_group: int) -> DataFrame:
    """For each language and source, the group whose estimate it uses."""
    sizes = docs.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < min_group
    rest = sizes.where(small).groupBy("lang").agg(F.sum("n").alias("others"))
    joined = sizes.join(rest.withColumnRenamed("lang", "__lang"), F.col("lang").eqNullSafe(F.col("__lang")), "left")
    name = lambda *parts: F.to_json(F.struct(*parts))
    group = F.when(~small, name(F.lit(2).alias("by"), "lang", "source")).when(F.col("others") >= min_group, name(F.lit(1).alias("by"), "lang"))
    return joined.select("lang", "source", "n", F.coalesce(group, F.lit("rest")).alias("group"))


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    groups = bounded(groups.withColumnsRenamed({"lang": "__lang", "source": "__source"}))
    same = rows["lang"].eqNullSafe(F.col("__lang")) & rows["source"].eqNullSafe(F.col("__source"))
    return rows.join(groups, same, "left").drop("__lang", "__source")


def fit(statistics: DataFrame, core: float = CORE, steps: int = STEPS, min_group: int = MIN_GROUP) -> DataFrame:
    """The MCD estimate for every language and source, from documents that pass the fixed limits.

    ``statistics`` comes from :func:`with_statistics` and is read several times,
    so it should be stored. If fewer than ``min_group`` documents are left without
    a group of their own, they get the estimate of all documents. Only a table
    with fewer than ``min_group`` such documents in all has no estimate: then
    nothing says what is usual, and the fixed limits alone decide.
    """
    docs = statistics.where(~F.col("base_failed")).select("lang", "source", *FEATURES)
    groups = materialize_slices(_groups(docs, min_group))
    left = groups.where("group = 'rest'").agg(F.sum("n")).first()[0] or 0
    groups = groups.drop("n")
    rows = _join_groups(docs, groups)
    if 0 < left < min_group:
        rows = rows.where("group <> 'rest'").unionByName(docs.withColumn("group", F.lit("rest")))
    middle = rows.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile_approx(x, F.lit(0.5), F.lit(1000)).alias(f"m_{i}") for i, x in enumerate(FEATURES))
    )
    # The first distances are from the medians, each feature alone.
    spread = [F.lit(1 / s if i == j else 0.0).alias(f"r_{i}_{j}") for i, s in enumerate(FEATURES.values()) for j in range(i + 1)]
    estimate = materialize_slices(middle.where(F.col("n") >= min_group).select("group", *(f"m_{i}" for i in range(_N)), *spread))
    scale = _consistency(core)
    for _ in range(steps):
        measured = rows.join(bounded(estimate), "group").select("group", *FEATURES, _distance().alias("d"))
        cut = measured.groupBy("group").agg(F.percentile_approx("d", F.lit(core), F.lit(1000)).alias("cut"))
        nearest = measured.join(bounded(materialize_slices(cut)), "group").where(F.col("d") <= F.col("cut"))
        estimate = materialize_slices(_estimate(nearest, scale))
    return groups.join(bounded(estimate), "group", "left").drop("group")


def judge(statistics: DataFrame, estimates: DataFrame, cut: float = CUT) -> DataFrame:
    """Add ``distance`` (squared; null without an estimate) and ``kept`` to rows with statistics."""
    joined = _join_groups(statistics, estimates).withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut)
    return joined.withColumn("kept", kept).drop(*_ESTIMATE, *FEATURES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents (``text``, ``lang``, ``source``) that pass all rules, with their columns unchanged.

    The documents are stored once with their counts, under the shared work
    folder; fitting reads only the counts, and texts are never shuffled. Null and
    empty texts are too short; null languages and sources are groups of their
    own; repeated rows are judged alike.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "counted_documents")
    row = F.struct(*(F.col(c) for c in docs.columns)).alias("__row")
    with_statistics(docs.select(row, "text", "lang", "source")).drop("text").write.parquet(path)
    counted = spark.read.parquet(path)
    return judge(counted, materialize_slices(fit(counted))).where("kept").select("__row.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether it passes the fixed limits and its source's outlier test."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", "source")
    statistics = materialize_slices(with_statistics(docs).drop("text"))
    judged = judge(statistics, fit(statistics))
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
