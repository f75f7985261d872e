"""Find secrets in texts: known forms, and strings that pass a battery of randomness tests.

Known forms (assignments to a password or token, access keys, long hex runs) are
patterns. Any other unbroken string of 20 or more key characters is a candidate.
Its encoding is the smallest alphabet that holds it, and three tests ask whether
it could be random draws from there: a chi-squared test of even use, a runs test
and a test of serial correlation. A string that fails none is then weighed
against ordinary text: the ratio of its chances under the alphabet and under the
characters of its own document bounds the p-value of "this is just text".

Over a large corpus some text looks random by chance. The Benjamini-Hochberg
procedure over all candidates limits the share of such finds, separately for
short, middling and long strings, because short ones carry less evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices
from shardstream.llm import words
from shardstream.session import ship_package

KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERIES = 0.01
# A string fails the battery when the joint p-value of the three tests is below this.
REJECT = 0.001
# Candidate lengths from which a new stratum begins.
STRATA = (20, 32, 64)

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Texts without any of these cannot hold a span of any kind.
_ANY = r"(?i:password|passwd|secret|token|api_?key)|[A-Za-z0-9+/_-]{20}"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "lower": _LOWER,
    "upper": _UPPER,
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER,
    "letters": _UPPER + _LOWER,
    "base62": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
    "mixed": _UPPER + _LOWER + _DIGITS + "+/-_",
}
_SETS = {name: frozenset(a) for name, a in ENCODINGS.items()}
_CODES = {name: {c: i for i, c in enumerate(a)} for name, a in ENCODINGS.items()}
# Ordinary text before any is seen: characters' shares, worth this many characters.
_PRIOR_WEIGHT = 500
_PRIOR = {c: 0.90 / 26 for c in _LOWER} | {c: 0.05 / 26 for c in _UPPER} | {c: 0.03 / 10 for c in _DIGITS} | {c: 0.02 / 4 for c in "+/-_"}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Known forms as (start, kind number, end), in order; lengths are checked after matching."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def encoding(string: str) -> str | None:
    """The smallest alphabet that holds every character."""
    used = set(string)
    return next((name for name, a in _SETS.items() if used <= a), None)


def _upper_normal(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(string: str, alphabet: str) -> float:
    """Joint p-value of the battery; near 0 means that the string is not uniformly random."""
    codes = np.fromiter(map(_CODES[alphabet].__getitem__, string), np.int64, len(string))
    size, n = len(ENCODINGS[alphabet]), len(codes)
    counts = np.bincount(codes, minlength=size)
    chi, df = float(((counts - n / size) ** 2).sum() * size / n), size - 1
    spread = 2 / (9 * df)  # Wilson and Hilferty's normal form of chi-squared
    even = _upper_normal(((chi / df) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    high = codes >= size / 2
    a, b = int(high.sum()), n - int(high.sum())
    if a and b:
        runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
        deviation = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        run = 2 * _upper_normal(max(abs(runs - mean) - 0.5, 0) / deviation)
    else:
        run = 2.0 ** (1 - n)
    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = 2 * _upper_normal(abs(float((centred[1:] * centred[:-1]).sum()) / power) * math.sqrt(n)) if power else 0.0
    half = -sum(math.log(max(p, 1e-300)) for p in (even, run, serial))
    return math.exp(-half) * (1 + half + half * half / 2)  # Fisher: chi-squared with six degrees


def text_evidence(string: str, alphabet: str, counts: dict[str, int], total: int) -> float:
    """Minus log10 of the p-value that ordinary text of this document gives such a string."""
    chance = sum(math.log10((counts.get(c, 0) + _PRIOR_WEIGHT * _PRIOR[c]) / (total + _PRIOR_WEIGHT)) for c in string)
    return -len(string) * math.log10(len(ENCODINGS[alphabet])) - chance - math.log10(len(ENCODINGS))


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, float]]:
    """Strings outside the known forms that pass the battery: (start, end, evidence); failures have evidence 0."""
    out, counts = [], None
    known, passed, reach = sorted(known), 0, 0
    for m in _CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            reach, passed = max(reach, known[passed][2]), passed + 1
        if reach > m.start():
            continue
        name = encoding(m[0])
        if counts is None:
            seen, n = np.unique(np.frombuffer(text.encode("ascii", "ignore"), np.uint8), return_counts=True)
            counts = {chr(c): k for c, k in zip(seen.tolist(), n.tolist(), strict=True)}
        random = randomness(m[0], name) >= REJECT
        rest = {c: counts.get(c, 0) - m[0].count(c) for c in _PRIOR}  # the string is no evidence about its surroundings
        out.append((m.start(), m.end(), max(text_evidence(m[0], name, rest, sum(rest.values())), 0.0) if random else 0.0))
    return out


SPANS = "doc_id long, known array<struct<start: int, kind: int, end: int>>, strings array<struct<start: int, end: int, evidence: double>>"
_TYPES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("known", pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
        ("strings", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))),
    ]
)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch, "text"):
            n = part.num_rows
            known, strings = [[] for _ in range(n)], [[] for _ in range(n)]
            maybe = pc.fill_null(pc.match_substring_regex(part.column("text"), _ANY), False)
            rows = np.flatnonzero(maybe.to_numpy(zero_copy_only=False))
            for i, text in zip(rows.tolist(), part.column("text").take(pa.array(rows)).to_pylist(), strict=True):
                base = base_spans(text)
                known[i] = [dict(zip(("start", "kind", "end"), s, strict=True)) for s in base]
                strings[i] = [dict(zip(("start", "end", "evidence"), s, strict=True)) for s in candidates(text, base)]
            arrays = [part.column("doc_id"), pa.array(known, _TYPES[1].type), pa.array(strings, _TYPES[2].type)]
            yield pa.RecordBatch.from_arrays(arrays, schema=_TYPES)


def _limits(scanned: DataFrame, rate: float) -> list[float]:
    """Per stratum, the least evidence that keeps false discoveries under ``rate``.

    Only a histogram of the evidence, in steps of 0.1, is brought together.
    """
    bins = (
        scanned.select(F.explode("strings").alias("s"))
        .select(_stratum(F.col("s.end") - F.col("s.start")).alias("stratum"), F.least(F.floor(F.col("s.evidence") * 10), F.lit(3000)).alias("bin"))
        .groupBy("stratum", "bin").agg(F.count(F.lit(1)).alias("n"))
    )
    down = Window.partitionBy("stratum").orderBy(F.desc("bin"))
    ranked = bins.select("stratum", "bin", F.sum("n").over(down).alias("found"), F.sum("n").over(Window.partitionBy("stratum")).alias("m"))
    kept = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("m") <= F.lit(rate) * F.col("found"))
    least = {r.stratum: r.bin / 10 for r in kept.groupBy("stratum").agg(F.min("bin").alias("bin")).collect()}
    return [least.get(k, math.inf) for k in range(len(STRATA))]


def _stratum(length):
    return sum(((length >= s).cast("int") for s in STRATA[1:]), F.lit(0))


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of ``docs`` (``doc_id``, ``text``): ``doc_id`` and ``spans``, an array of (start, kind, end).

    Positions are code points, the end exclusive; ``kind`` indexes :data:`KINDS`.
    Null and empty texts have no spans; repeated rows repeat and a null
    ``doc_id`` stays null; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = materialize_slices(rows.mapInArrow(_scan, SPANS))
    limits = F.array(*map(F.lit, _limits(scanned, rate)))
    found = F.filter("strings", lambda s: s.evidence >= F.element_at(limits, _stratum(s.end - s.start) + 1))
    added = F.transform(found, lambda s: F.struct(s.start.alias("start"), F.lit(3).alias("kind"), s.end.alias("end")))
    return scanned.select("doc_id", F.array_sort(F.concat("known", added)).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    line = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    known = F.filter("spans", lambda s: s.kind < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(line(known).cast("binary"), 256).alias("base_sha256"),
        line("spans").alias("spans"),
    )
