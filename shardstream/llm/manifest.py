"""A Merkle manifest of a dataset, and proofs that climb it in a recursive query.

Every document is a leaf. The leaves of a source, in order of ``doc_id``, are
hashed three at a time until one node is left, the source's subroot; subroots,
in order of source, are hashed the same way into the root. Two tables keep the
tree: ``leaves``, and ``nodes``, whose rows hold the built levels. A row covers up
to six levels, 729 nodes wide, and names its parent row and its place there. To
check documents, a recursive query climbs from every leaf by these links. Each
step appends the siblings of the row's levels and folds the digest up through them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardstream.functions.order import materialize_slices, rank_within
from shardstream.operators.joins import bounded

FAN = 3
# Levels that one row of ``nodes`` covers, and the nodes on the lowest of them.
HEIGHT = 6
WIDTH = FAN**HEIGHT
# A row is numbered by its first leaf and its rows below; rows over sources come after the others.
ROWS, SOURCE_ROWS = 64, 32
# Rows above the first that are broadcast, 35 KB each; they do for 500 million leaves.
MAX_ROWS = 1000
# Stands for a null doc_id.
NO_ID = -(2**63)
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# The level above some digests: each run of three, hashed as hex text.
NEXT_LEVEL = """
unhex(array_join(transform(sequence(0, (octet_length({level}) - 1) div 96),
                           i -> sha2(lower(hex(substring({level}, i * 96 + 1, 96))), 256)), ''))
"""

# From ``c`` through the levels of the row above it, ``n``: one digest up a level at a time, past its siblings.
STEP = """
SELECT c.doc_id, c.leaf, c.subroot, n.parent, n.place, aggregate(
  n.levels,
  named_struct('at', c.place, 'folded', c.folded, 'siblings', c.siblings),
  (s, level) -> named_struct(
    'at', s.at div 3,
    'folded', unhex(sha2(lower(hex(concat(
      substring(level, s.at div 3 * 96 + 1, s.at % 3 * 32), s.folded, substring(level, s.at * 32 + 33, 64 - s.at % 3 * 32)))), 256)),
    'siblings', concat(
      s.siblings, substring(level, s.at div 3 * 96 + 1, s.at % 3 * 32), substring(level, s.at * 32 + 33, 64 - s.at % 3 * 32)))) AS way
"""

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, subroot, parent, place, folded, siblings FROM {{claims}}
  UNION ALL
  SELECT doc_id, leaf, subroot, parent, place, way.folded, way.siblings
  FROM ({STEP} FROM climb c JOIN {{nodes}} n ON n.node = c.parent)
)
SELECT doc_id, leaf, subroot, folded, siblings FROM climb WHERE parent IS NULL
"""


def hex_text(digest: str | Column) -> Column:
    return F.lower(F.hex(digest))


def leaf_digest(*columns: str) -> Column:
    """The digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _digests(docs: DataFrame) -> DataFrame:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id")
    return docs.select(doc_id, F.col("source").cast("string").alias("source"), leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest"))


def _rows(nodes: DataFrame, first: int) -> list[DataFrame]:
    """Many trees, from ``nodes`` (``start``, ``size``, ``index``, ``digest``) up, in rows of ``HEIGHT`` levels.

    ``start`` names a tree, ``size`` is the number of its nodes at the bottom.
    Returns the given nodes and then, row by row, what they hash into. Each gets
    its number ``node``, the row above as ``parent`` and its ``place`` there; both
    are null at the top.
    """
    found, width, row = [], 1, first
    largest = nodes.agg(F.max("size")).first()[0] or 0

    def number(index: str, width: int, row: int) -> Column:
        return (F.col("start") + F.expr(index) * width) * ROWS + row

    while True:
        more = F.col("size") > 1
        above = {"parent": F.when(more, number(f"index div {WIDTH}", width * WIDTH, row + 1)), "place": F.when(more, F.col("index") % WIDTH)}
        found.append(nodes.withColumns({"node": number("index", width, row), **above}))
        if largest <= 1:
            return found
        runs = nodes.where(more).groupBy("start", "size", F.expr(f"index div {WIDTH}").alias("index"))
        runs = runs.agg(F.expr("listagg(digest) WITHIN GROUP (ORDER BY index)").alias("digests"))
        # A tree that ends here has one node left after fewer levels.
        height = f"size(filter(array({', '.join(str(FAN**k) for k in range(HEIGHT))}), x -> x < size))"
        step = f"(s, k) -> array_append(s, {NEXT_LEVEL.format(level='element_at(s, -1)')})"
        levels = runs.withColumn("levels", F.expr(f"aggregate(sequence(1, {height}), array(digests), {step})")).drop("digests")
        nodes = materialize_slices(
            levels.withColumns(
                {
                    "size": F.expr(f"(size + {WIDTH - 1}) div {WIDTH}"),
                    "digest": F.element_at("levels", -1),
                    "levels": F.expr("slice(levels, 1, size(levels) - 1)"),
                }
            )
        )
        largest, width, row = -(-largest // WIDTH), width * WIDTH, row + 1


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of ``docs`` (``doc_id, source, lang, n_chars, text``) to the new folder ``path``.

    Null sources and null ids come first, rows that share an id stand in order of
    their digests, and repeated rows are leaves of their own. An empty table
    has no leaves and no root. Other columns take no part.
    """
    leaves = materialize_slices(_digests(docs))  # ranking reads them twice
    order = [F.col("source").asc_nulls_first(), F.col("doc_id"), F.col("digest")]
    ranked = materialize_slices(rank_within(leaves, [], order))
    sources = ranked.groupBy(F.col("source").alias("__source")).agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("size"))
    sources = bounded(materialize_slices(sources))
    placed = ranked.join(sources, F.col("source").eqNullSafe(F.col("__source"))).withColumn("index", F.col("rank") - F.col("start"))
    below = _rows(placed.select("doc_id", "digest", "start", "size", "index"), 0)
    tops = reduce(DataFrame.unionByName, [row.where("size = 1").select("start", "node", "digest") for row in below])
    subroots = materialize_slices(rank_within(materialize_slices(tops), [], [F.col("start")], "place"))
    count = {"size": F.lit(subroots.count()).cast("long"), "index": F.col("place") - 1, "start": F.lit(0).cast("long")}
    over = _rows(subroots.withColumn("subtree", F.col("start")).withColumns(count), SOURCE_ROWS)
    # A subroot goes on in the tree over the sources.
    links = over[0].select(F.col("subtree").alias("start"), F.col("digest").alias("subroot"), F.col("parent").alias("up"), F.col("place").alias("at"))
    links = bounded(materialize_slices(links))
    up = {"parent": F.when(F.col("size") == 1, F.col("up")).otherwise(F.col("parent")), "place": F.when(F.col("size") == 1, F.col("at")).otherwise(F.col("place"))}
    below = [row.join(links, "start").withColumns(up) for row in below]
    below[0].select("parent", "place", "doc_id", F.col("digest").alias("leaf"), "subroot").write.parquet(f"{path}/leaves")
    none = docs.sparkSession.createDataFrame([], "node long, parent long, place long, levels array<binary>")
    inner = [row.select(none.columns) for row in (*below[1:], *over[1:])]
    reduce(DataFrame.unionByName, inner, none).write.parquet(f"{path}/nodes")
    over[-1].select("digest").write.parquet(f"{path}/root")


def _climb(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each claim's ``folded`` digest at the top, and the ``siblings`` passed on the way.

    Many leaves meet in few rows further up, so those rows are broadcast where
    they fit; only the first rows, 729 leaves each, are met by a shuffle.
    """
    spark = claims.sparkSession
    first = F.col("node") % ROWS == 1
    met = spark.sql(f"{STEP} FROM {{claims}} c JOIN {{nodes}} n ON n.node = c.parent", claims=claims, nodes=nodes.where(first))
    met = met.select("doc_id", "leaf", "subroot", "parent", "place", "way.folded", "way.siblings")
    claims = met.unionByName(claims.where(f"parent IS NULL OR parent % {ROWS} <> 1"))
    nodes = bounded(nodes.where(~first), MAX_ROWS)
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the climb ends at the root; its rows grow with the leaves
    try:
        return materialize_slices(spark.sql(CLIMB, claims=claims, nodes=nodes))
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


def verify(docs: DataFrame, path: str) -> DataFrame:
    """Check ``docs`` against the manifest at ``path``, one row per leaf of the manifest.

    Returns ``doc_id``, ``leaf``, ``subroot`` and ``root`` as stored, ``siblings``
    (the digests that prove the leaf, from below), ``folded_root`` (the root as it
    would be if only this document had its present content) and ``verified``. A
    document that is gone has no folded root and isn't verified. Rows that share
    an id pass if any row of the id still has the leaf's digest.
    """
    spark = docs.sparkSession
    leaves, nodes = (spark.read.parquet(f"{path}/{t}") for t in ("leaves", "nodes"))
    now = materialize_slices(_digests(docs).select("doc_id", "digest"))
    same = now.select("doc_id", F.col("digest").alias("leaf"), F.lit(True).alias("same")).distinct()
    found = leaves.join(same, ["doc_id", "leaf"], "left").join(now.groupBy("doc_id").agg(F.min("digest").alias("now")), "doc_id", "left")
    claims = found.withColumns({"folded": F.when(F.col("same"), F.col("leaf")).otherwise(F.col("now")), "siblings": F.lit(b"")}).drop("same", "now")
    root = spark.read.parquet(f"{path}/root").first()
    root = F.lit(bytes(root.digest) if root else None).cast("binary")
    return _climb(claims, nodes).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        hex_text("leaf").alias("leaf"),
        hex_text("subroot").alias("subroot"),
        hex_text(root).alias("root"),
        "siblings",
        hex_text("folded").alias("folded_root"),
        F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"),
    )


def proofs(docs: DataFrame, path: str) -> DataFrame:
    """:func:`verify` with a digest of each leaf's siblings, ``proof_sha256``, in their place."""
    proof = F.sha2(hex_text("siblings").cast("binary"), 256).alias("proof_sha256")
    return verify(docs, path).select("doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified")
