"""A Merkle manifest of a dataset: one digest that vouches for every document.

Each key (a language, say) has a tree of its own over its documents in id order; a node
hashes up to ``FAN_OUT`` nodes of the level below, and the trees' roots are in turn the
leaves of a tree over all keys.  Whoever knows the top digest can check any single
document with the sibling digests on its way up, its *proof*.

Nodes are kept as a postorder log: in the order in which they are completed when leaves
arrive one by one.  A node's place in the log follows from the sizes of the subtrees
before it (``log_place``), so builders work on aligned runs of leaves in parallel, write
their nodes in completion order, and a proof's siblings are found by address.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.session import stored

FAN_OUT = 8
# Levels that one builder completes over its aligned run of 8 ** 4 leaves.
LEVELS = 4
RUN = FAN_OUT ** LEVELS
PROOF = "array<struct<before:string,after:string>>"
_ARROW_PROOF = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its size in bytes, a colon and its text; ``-`` if null."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def depth(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while leaves > 1:
        leaves = -(-leaves // FAN_OUT)
        levels += 1
    return levels


def log_place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where nodes of a level stand in the postorder log of a tree with so many leaves.

    A node is completed by its last leaf.  Before it stand all nodes completed by earlier
    leaves and, below it, those that the same leaf completes.
    """
    last = np.minimum((np.asarray(index, np.int64) + 1) * FAN_OUT ** level, leaves)
    place = np.full(last.shape, -1, np.int64)
    for k in range(depth(leaves) + 1):
        size = FAN_OUT ** k
        place += np.where(last == leaves, -(-leaves // size), last // size) if k <= level else (last - 1) // size
    return place


def numbered(leaves: DataFrame) -> DataFrame:
    """Add ``index``, a leaf's place in its tree by ``doc_id`` then ``leaf``, and ``leaves``, the tree's size.

    Tasks number their own sorted rows; a small table of each task's rows per tree gives
    where they begin, so one tree may hold any share of the rows.
    """
    at, task = F.monotonically_increasing_id(), F.spark_partition_id()
    rows = stored(leaves.repartitionByRange("tree", "doc_id", "leaf").sortWithinPartitions("tree", "doc_id", "leaf")
                  .select("*", at.alias("at"), task.alias("task")), "manifest-leaves")
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select(F.col("tree").alias("_tree"), F.col("task").alias("_task"),
                          (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                          F.sum("n").over(tree).alias("leaves"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("task") == F.col("_task"))
    return rows.join(shifts, same).withColumn("index", F.col("at") + F.col("shift")).drop(
        "_tree", "_task", "at", "task", "shift")


def _built(nodes: DataFrame, base: int) -> DataFrame:
    """The log rows that complete ``nodes`` (``tree, index, leaves, node`` at level ``base``) by up to four levels."""
    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("index")
        leaves, first, names = run["leaves"][0].as_py(), run["index"][0].as_py(), run["node"].to_pylist()
        levels = [] if base else [(0, first, names)]  # higher up, the round below has written these
        for level in range(base + 1, min(base + LEVELS, depth(leaves)) + 1):
            first //= FAN_OUT
            names = [sha256("".join(names[i:i + FAN_OUT]).encode()).hexdigest() for i in range(0, len(names), FAN_OUT)]
            levels.append((level, first, names))
        index = [np.arange(first, first + len(names)) for _, first, names in levels]
        rows = pa.table({
            "place": np.concatenate([log_place(level, i, leaves) for (level, _, _), i in zip(levels, index)]),
            "level": np.concatenate([np.full(len(names), level, np.int32) for level, _, names in levels]),
            "index": np.concatenate(index), "node": pa.array([n for _, _, names in levels for n in names])})
        rows = rows.sort_by("place")
        same = np.zeros(len(rows), np.int64)  # the run's tree and its size stand in every row
        return pa.table({"tree": run["tree"].take(same), "leaves": run["leaves"].take(same),
                         **{c: rows[c] for c in rows.column_names}})

    kind = nodes.schema["tree"].dataType.simpleString()
    run = F.floor(F.col("index") / RUN).alias("run")
    return nodes.select("tree", "index", "leaves", "node").groupBy("tree", run).applyInArrow(
        build, f"tree {kind}, leaves long, place long, level int, index long, node string")


def build_log(leaves: DataFrame) -> list[DataFrame]:
    """The postorder log of every tree over numbered leaves, one part per round of builders.

    Rows: ``tree``, ``leaves`` (the tree's size), ``place`` in the tree's log, ``level``,
    ``index`` within the level and ``node``, the digest.  A round completes four levels, so
    a tree of n documents takes log8(n) / 4 rounds; the largest tree's size is all that
    leaves the tasks.
    """
    nodes, parts = leaves.withColumnRenamed("leaf", "node"), []
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    while not parts or depth(largest) > LEVELS * len(parts):
        base = LEVELS * len(parts)
        parts.append(stored(_built(nodes, base), "manifest-log"))
        nodes = parts[-1].filter(F.col("level") == base + LEVELS).filter(F.col("leaves") > FAN_OUT ** (base + LEVELS))
    return parts


def roots(log: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree: the last row of its log."""
    found = None
    for part in log:
        top = part.filter((F.pow(F.lit(FAN_OUT), "level") >= F.col("leaves"))
                          & ((F.col("level") == 0) | (F.pow(F.lit(FAN_OUT), F.col("level") - 1) < F.col("leaves"))))
        top = top.select("tree", F.col("node").alias("root"))
        found = top if found is None else found.unionByName(top)
    return found


def proofs(log: list[DataFrame], leaves: DataFrame) -> DataFrame:
    """The numbered ``leaves`` with their ``proof``: per level the siblings' digests, those before and those after.

    Goes down from the last round.  A run of leaves takes the siblings inside it, found by
    their places in the log, and adds the proof of its own root.
    """
    above = None
    for base in range(LEVELS * (len(log) - 1), -1, -LEVELS):
        nodes = log[base // LEVELS]
        if base:  # this round started from the roots that the one below has written
            nodes = nodes.unionByName(log[base // LEVELS - 1].filter(
                (F.col("level") == base) & (F.col("leaves") > FAN_OUT ** base)))
            nodes = nodes.withColumn("row", F.lit(None).cast("int"))
        else:
            rows = leaves.select(F.col("tree").alias("_tree"), F.col("index").alias("_index"),
                                 F.struct(*leaves.columns).alias("row"))
            own = nodes.filter(F.col("level") == 0).join(
                rows, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("index") == F.col("_index")))
            nodes = own.drop("_tree", "_index").unionByName(nodes.filter(F.col("level") > 0), allowMissingColumns=True)
        nodes = nodes.withColumn("above", F.lit(None).cast(PROOF)).withColumn(
            "run", F.floor(F.col("index") / F.pow(F.lit(FAN_OUT), F.lit(base + LEVELS) - F.col("level"))))
        if above is not None:
            nodes = nodes.unionByName(above.select(
                "tree", "leaves", F.col("index").alias("run"), F.lit(-1).cast("long").alias("place"),
                F.col("proof").alias("above")), allowMissingColumns=True)
        kinds = {c: nodes.schema[c].dataType.simpleString() for c in ("tree", "row")}
        above = nodes.groupBy("tree", "run").applyInArrow(
            _prover(base), f"tree {kinds['tree']}, leaves long, index long, row {kinds['row']}, proof {PROOF}")
    return above.select("row.*", "proof")


def _prover(base: int) -> Callable[[pa.Table], pa.Table]:
    """Proofs of the nodes at level ``base`` in one run of the log, whose first row may hold its root's proof."""
    def prove(run: pa.Table) -> pa.Table:
        run = run.sort_by("place")
        upper = []
        if run["place"][0].as_py() < 0:
            upper = run["above"][0].as_py()
            run = run.slice(1)
        leaves, places, nodes = run["leaves"][0].as_py(), run["place"].to_numpy(), run["node"].to_pylist()
        own = np.flatnonzero(run["level"].to_numpy() == base)
        index = run["index"].to_numpy()[own]
        found = [[] for _ in own]
        for level in range(base, min(base + LEVELS, depth(leaves))):
            at = index // FAN_OUT ** (level - base)
            members = np.unique(at)
            where = np.searchsorted(places, log_place(level, members, leaves))
            names, sides = [nodes[i] for i in where.tolist()], {}
            for k, m in enumerate(members.tolist()):
                first = k - m % FAN_OUT
                sides[m] = {"before": "".join(names[first:k]), "after": "".join(names[k + 1:first + FAN_OUT])}
            for proof, m in zip(found, at.tolist()):
                proof.append(sides[m])
        return pa.table({
            "tree": run["tree"].take(own), "leaves": run["leaves"].take(own), "index": run["index"].take(own),
            "row": run["row"].take(own), "proof": pa.array([p + upper for p in found], _ARROW_PROOF)})

    return prove


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def manifest(docs: DataFrame) -> DataFrame:
    """Manifest of documents that have ``tree``, ``doc_id`` and ``leaf``, a digest of their content.

    Returns their columns with ``subroot`` (their tree's root), ``root`` (the root over all
    trees' roots in ``tree`` order) and ``proof`` from leaf to root.  A null tree is a tree
    of its own and comes first, as does a null id; equal ids follow each other by digest,
    and repeated rows are leaves of their own.  An empty table gives no rows.
    """
    leaves = numbered(docs)
    log = build_log(leaves)
    tops = numbered(roots(log).select(F.lit(0).alias("tree"), F.col("tree").alias("doc_id"), F.col("root").alias("leaf")))
    top_log = build_log(tops)
    root = roots(top_log).first()
    paths = stored(proofs(top_log, tops).select(
        F.col("doc_id").alias("_tree"), F.col("leaf").alias("subroot"), F.lit(root and root["root"]).cast(
            "string").alias("root"), F.col("proof").alias("_upper")), "manifest-trees")  # one row per tree
    found = proofs(log, leaves).join(paths, F.col("tree").eqNullSafe(F.col("_tree")))
    return found.select(*docs.columns, "subroot", "root", F.concat("proof", "_upper").alias("proof"))


def manifest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy in which a third lost their capital letters."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    before = ["doc_id", "source", "lang", "n_chars"]
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select(F.col("lang").alias("tree"), "doc_id", digest(*map(F.col, before), F.col("text")).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                                digest(*map(F.col, before), changed)).alias("found"))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    checked = manifest(leaves).withColumn("folded_root", folded(F.coalesce("found", "leaf"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
