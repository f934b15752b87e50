"""SimHash near-duplicates: fingerprints, bit-sliced comparison and groups.

1. Each text becomes a 64-bit fingerprint: a bit is set where most of the
   hashes of its word shingles have it set.
2. Two fingerprints within ``radius`` bits agree entirely on at least
   ``BLOCKS - radius`` of ``BLOCKS`` bit ranges.  Each fingerprint is therefore filed once for
   every choice of that many ranges, and only those filed together are compared.
3. A file's fingerprints are stored as vertical bit planes, 64 to a machine
   word.  A query adds up its distance to 64 others at once with bitwise
   carry-save counters and drops a word when all its lanes exceed the radius.
4. A comparison returns a spanning set of links, never all pairs, and the links
   are contracted to groups by repeated joins.

Only distinct fingerprints are compared, so exact copies cost nothing here.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import stored

SHINGLE_WORDS = 4
RADIUS = 4
BLOCKS = 6
HASH_SEED = 42
# Files above this size are cut into parts that are compared two at a time.
FILE_ROWS = 2048
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long (null texts count as empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def _joined(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs (a, b) into a forest in which every item points at its group's least item."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return parent
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def close_groups(values: np.ndarray, group: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint the index of the first one linked to it within its group.

    ``group`` must be sorted; fingerprints of different groups are never linked.
    """
    n = len(values)
    parent = np.arange(n)
    if n < 2:
        return parent
    words = -(-n // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)  # plane, word
    queries = np.where(bits[:n].T == 1, _ALL, np.uint64(0))
    last = np.searchsorted(group, group, side="right") - 1
    first_word, last_word = (np.arange(n) + 1) // 64, last // 64
    spread = np.where(last > np.arange(n), last_word - first_word + 1, 0)
    step = 1 << 17
    totals = np.cumsum(spread)
    begin = 0
    while begin < n:  # bounded numbers of (query, word) comparisons at a time
        end = max(begin + 1, int(np.searchsorted(totals, (totals[begin - 1] if begin else 0) + step, side="right")))
        reps = spread[begin:end]
        q = np.repeat(np.arange(begin, end), reps)
        w = np.arange(len(q)) - np.repeat(np.cumsum(reps) - reps, reps) + first_word[q]
        begin = end
        if not len(q):
            continue
        # Lanes after the query and within its group are alive.
        low = np.clip(q + 1 - w * 64, 0, 63).astype(np.uint64)
        high = np.clip(last[q] - w * 64, 0, 63).astype(np.uint64)
        alive = (_ALL << low) & (_ALL >> (np.uint64(63) - high))
        count = [np.zeros(len(q), np.uint64) for _ in range(max(1, radius.bit_length()))]
        for bit in range(64):
            carry = planes[bit, w] ^ queries[bit, q]
            for k, counter in enumerate(count):
                count[k], carry = counter ^ carry, counter & carry
            alive &= ~(carry | _above(count, radius))
            if bit % 8 == 7:
                keep = alive != 0
                if not keep.all():
                    q, w, alive, count = q[keep], w[keep], alive[keep], [c[keep] for c in count]
                if not len(q):
                    break
        if len(q):
            row, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            parent = _joined(parent, q[row], w[row] * 64 + lane)
    return parent


def _above(count: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose counter exceeds the limit, by comparing bits from the highest."""
    more, equal = np.uint64(0), _ALL
    for k in reversed(range(len(count))):
        if limit >> k & 1:
            equal = equal & count[k]
        else:
            more, equal = more | (equal & count[k]), equal & ~count[k]
    return more


def _files(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Each fingerprint once per choice of bit ranges that a close one must share."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return distinct.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))
                           .alias("choice", "bits"))


def links(distinct: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints within ``radius`` bits."""
    files = _files(distinct, radius, blocks)
    parts = (files.groupBy("choice", "bits").count().filter(f"count > {FILE_ROWS}")
             .select("choice", "bits", F.ceil(F.col("count") / FILE_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # Part i meets every part j once: in the cell of (smaller, larger).
    cells = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda j: F.greatest(own, j) * F.col("parts") + F.least(own, j)))
    filed = (files.join(parts, ["choice", "bits"], "left")
             .select("fp", F.explode(cells).alias("cell"), "choice", "bits")
             .repartition("choice", "bits", "cell").sortWithinPartitions("choice", "bits", "cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def compared(rows: np.ndarray, upto: int) -> pa.RecordBatch:
            part = rows[:, :upto]
            change = np.any(part[1:, 1:] != part[1:, :-1], axis=0)
            group = np.concatenate(([0], np.cumsum(change)))
            first = close_groups(np.ascontiguousarray(part[0]).view(np.uint64), group, radius)
            linked = first != np.arange(upto)
            x, y = part[0][linked], part[0][first[linked]]
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
            rows = np.concatenate(held, axis=1)
            # The last file may go on in the next batch.
            same = np.all(rows[1:] == rows[1:, -1:], axis=0)
            cut = rows.shape[1] - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield compared(rows, cut)
            held = [rows[:, cut:]]
        if held and held[0].shape[1]:
            yield compared(held[0], held[0].shape[1])

    return filed.mapInArrow(run, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its connected component.

    Alternates two star contractions: every node's larger neighbours, then its
    smaller ones, are re-linked to its least neighbour, until nothing changes.
    """
    pairs = stored(edges.select("a", "b").filter("a < b").distinct(), "links")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b").filter("a < b").distinct()
        lower = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(lower, "b")
        pairs = stored(small.select(F.col("m").alias("a"), "b").union(
            small.select(F.col("m").alias("a"), F.col("a").alias("b"))).filter("a < b").distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the least id reachable over close fingerprints.

    Null and empty texts share the fingerprint zero and are linked like others.
    """
    prints = stored(fingerprints(docs, size), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(first.select("fp"), radius)).withColumnRenamed("node", "fp")
    rooted = stored(first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), "rooted")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fp", "component_id"), "fp")


def keep_first(docs: DataFrame) -> DataFrame:
    """Exactly one document of each near-duplicate group, the one with the least id.

    Ids may repeat or be null: a row is known by its id and its text's hash, and null
    ids come last.  Of rows that are equal in both any one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = F.col("doc_id") == F.col("component_id")
    surplus = stored(groups.groupBy(F.col("doc_id").alias("key"), first.alias("first")).count()
                     .filter("not first or count > 1").select("key", "first"), "surplus")
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    repeated = rows.join(surplus.filter("first"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(surplus, "key", "left_anti").union(repeated).select("doc.*")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
