"""Document fingerprints by locally consistent parsing.

A text is cut into phrases whose borders depend only on nearby characters:
deterministic coin tossing turns each symbol, seen against the one before it,
into one of a few labels, and phrases begin where a label is a local maximum.
Every phrase gets a name that depends on its symbols alone, and the names are
parsed again in the same way, level by level.  Equal substrings so get equal
names inside, wherever they stand.

The fingerprint keeps, for each of ``SLOTS`` hash classes, the least name in it.
Two fingerprints' equal slots estimate how many phrases their texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.session import stored

SLOTS = 64
EMPTY = 0xFFFF
# Names from this level on enter the fingerprint; lower ones are mere letter groups.
LEAST_LEVEL = 2
# Characters parsed together.
BATCH_CHARS = 500_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _B
    return (x ^ (x >> np.uint64(29))) * _A


def _tossed(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before, plus that bit."""
    before = np.empty_like(x)
    before[1:] = x[:-1]
    before[first] = x[first] ^ x.dtype.type(1)
    differ = x ^ before
    lowest = np.bitwise_count((differ & -differ) - x.dtype.type(1))
    return (2 * lowest + ((x >> lowest.astype(x.dtype)) & x.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def _level(x: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level, with their documents."""
    new = np.ones(len(x), bool)
    new[1:] = (x[1:] != x[:-1]) | (doc[1:] != doc[:-1])
    if not new.all():  # a run of equal symbols becomes one
        at = np.flatnonzero(new)
        length = np.diff(at, append=len(x)).astype(np.uint64)
        x, doc = np.where(length > 1, _mixed(x[at] + length * _A), x[at]), doc[at]
    first = np.ones(len(x), bool)
    first[1:] = doc[1:] != doc[:-1]
    starts = np.flatnonzero(first)
    label = _tossed(x, starts)
    for _ in range(2):  # 128 labels become 14, then 8
        label = _tossed(label, starts)
    border = first.copy()
    border[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[2:]
    at = np.flatnonzero(border)
    place = np.arange(len(x)) - np.repeat(at, np.diff(at, append=len(x)))
    return _mixed(np.add.reduceat(_mixed(x + (place + 1).astype(np.uint64) * _A), at)), doc[at]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values per text; equal texts get equal rows."""
    slots = np.full(len(texts) * SLOTS, EMPTY, np.uint16)
    x = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    level = 0
    while len(x):
        x, doc = _level(x, doc)
        level += 1
        alone = np.ones(len(x), bool)  # a text's last remaining name always counts
        alone[1:] &= doc[1:] != doc[:-1]
        alone[:-1] &= doc[1:] != doc[:-1]
        used = alone if level < LEAST_LEVEL else slice(None)
        name = _mixed(x[used])
        value = np.minimum((name >> np.uint64(8)) & np.uint64(0xFFFF), EMPTY - 1).astype(np.uint16)
        np.minimum.at(slots, doc[used] * SLOTS + (name >> np.uint64(58)).astype(np.int64), value)
        x, doc = x[~alone], doc[~alone]
    return slots.reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of phrases in common, row by row (1 for two empty texts)."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(used == 0, 1.0, 2 * same / np.maximum(used + same, 1))


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_COLUMNS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def _compared(ids: list, texts: list[str], following: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    """Result rows for texts and the texts after them."""
    edited = [half_replaced(t, n) for t, n in zip(texts, following)]
    # A following text is mostly the next text itself.
    chained = all(n is t for n, t in zip(following, texts[1:]))
    own = fingerprints(texts + ([following[-1]] if chained else following))
    after = own[1:] if chained else own[len(texts):]
    own, changed = own[:len(texts)], fingerprints(edited)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, id_type), pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]),
        pa.array([r.astype(">u2").tobytes().hex() for r in own]),
        pa.array([r.astype(">u2").tobytes().hex() for r in changed]),
        pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint and its likeness to an edited copy and to the next document.

    The next document is the one with the next higher id, after the last the first;
    the edited copy has its last half replaced by that one's start.  Null texts
    count as empty, and rows with equal ids are ordered by text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        ids: list = []
        texts: list[str] = []
        size, head = 0, None

        def result(batch: pa.RecordBatch) -> pa.RecordBatch:
            nothing = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.string(), pa.string())]
            return pa.RecordBatch.from_arrays([*batch.columns, *nothing], names)

        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
                 "part", "head", "tail"]
        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0), batch.column(1)):
                ids.append(key.as_py())
                texts.append(text.as_py() or "")
                head = texts[0] if head is None else head
                size += len(texts[-1])
                if size >= BATCH_CHARS and len(texts) > 1:
                    yield result(_compared(ids[:-1], texts[:-1], texts[1:], id_type))
                    ids, texts = ids[-1:], texts[-1:]
                    size = len(texts[0])
        if texts:
            if len(texts) > 1:
                yield result(_compared(ids[:-1], texts[:-1], texts[1:], id_type))
            # The last document's successor lies in another partition.
            yield pa.RecordBatch.from_arrays([
                pa.array(ids[-1:], id_type), *[pa.nulls(1, t) for t in (
                    pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())],
                pa.array([part], pa.int64()), pa.array([head]), pa.array(texts[-1:])], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                key, tail, following = (c[k].as_py() for c in batch.columns)
                yield _compared([key], [tail], [following], batch.column(0).type)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    found = stored(ordered.mapInArrow(run, f"doc_id {kind}, {_COLUMNS}, part long, head string, tail string"), "fingerprints")
    ends = found.filter("part is not null")  # one row per partition
    order = Window.orderBy("part")
    after = ends.select("part").select("part", F.coalesce(
        F.lead("part").over(order), F.first("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).alias("next_part"))
    heads = ends.select(F.col("part").alias("next_part"), F.col("head").alias("following"))
    closed = (ends.select("part", "doc_id", "tail").join(after, "part").join(heads, "next_part")
              .select("doc_id", "tail", "following").mapInArrow(finish, f"doc_id {kind}, {_COLUMNS}"))
    return found.filter("part is null").drop("part", "head", "tail").union(closed)


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and neighbours."""
    return compare_neighbours(spark.read.parquet(f"{source_dir}/documents.parquet"))
