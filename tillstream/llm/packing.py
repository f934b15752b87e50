"""Packing tokenised documents into training sequences of a fixed length.

Documents are encoded and cut into pieces of at most one sequence.  Pieces go
to the fullest sequence that still has room (best fit, longest first); a local
search then moves and exchanges pieces between sequences that aren't full, which
raises the sum of squared fills until some of them are empty.

Every input partition is packed as a stream, in its given order, with a bounded
number of pieces in memory.  Sequences with room left are packed anew with the
pieces that follow.  What is still short at a partition's end meets the short
sequences of the other partitions in a second search, so the result hardly depends
on how the input is split; only these pieces are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tokens import encoder, tokenizer_file
from tillstream.session import stored

CAPACITY = 4096
END_ID = 1
# Pieces packed at once; a piece takes at most 16 KB.
BATCH_PIECES = 8192
# Sequences' worth of pieces in a task of the second search, 16 KB each.
SHORT_SEQUENCES = 2048


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Sequence number per piece: longest first, into the fullest sequence with room."""
    where = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with room r exists
    used = 0
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        where[i] = target
        with_room[room - size].append(target)
        rooms |= 1 << (room - size)
    return where


def exchange(lengths: np.ndarray, where: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Empty sequences by moves and exchanges that raise the sum of squared fills.

    The emptiest sequence gives a piece to a fuller one that has room, or swaps
    one or any two of its pieces for a shorter one there.  It ends when no sequence
    can be saved any more, or a pass over all of them saves none.  The sequences
    left are numbered from 0 in their old order.
    """
    where = where.copy()
    fill = np.bincount(where, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    saved = True
    while saved and np.count_nonzero(fill) > fewest:
        saved = False
        for donor in np.argsort(fill, kind="stable").tolist():
            if fill[donor] in (0, capacity):
                continue
            while fill[donor] and _give(lengths, where, fill, donor, capacity):
                pass
            if not fill[donor]:
                saved = True
                if np.count_nonzero(fill) <= fewest:
                    break
    return np.unique(where, return_inverse=True)[1]


def _give(lengths: np.ndarray, where: np.ndarray, fill: np.ndarray, donor: int, capacity: int) -> bool:
    """Make one improving move or exchange out of ``donor``; False if there is none."""
    room = np.where((fill >= fill[donor]) & (fill > 0), capacity - fill, 0)
    room[donor] = 0
    own = np.flatnonzero(where == donor)
    own = own[np.argsort(-lengths[own], kind="stable")]
    for i in own:
        targets = np.flatnonzero(room >= lengths[i])
        if len(targets):
            target = targets[np.argmin(room[targets])]
            fill[donor] -= lengths[i]
            fill[target] += lengths[i]
            where[i] = target
            return True
    others = np.flatnonzero(room[where] > 0)
    if not len(others):
        return False
    # More than two pieces of a length add no new pair, so the pairs stay few.
    kept = own[np.concatenate((np.ones(min(2, len(own)), bool), lengths[own[2:]] != lengths[own[:-2]]))]
    a, b = np.triu_indices(len(kept))  # a piece with itself stands for the piece alone
    sums = lengths[kept[a]] + np.where(a == b, 0, lengths[kept[b]])
    order = np.argsort(sums, kind="stable")
    # For each piece elsewhere, the most that fits in its place.
    fits = np.searchsorted(sums[order], lengths[others] + room[where[others]], side="right") - 1
    gain = np.where(fits >= 0, sums[order[fits]] - lengths[others], 0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return False
    target, given = where[others[best]], order[fits[best]]
    where[others[best]] = donor
    where[kept[[a[given], b[given]]]] = target
    fill[target] += gain[best]
    fill[donor] -= gain[best]
    return True


def _offsets(lengths: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces in order of their sequences, and where each begins in its own."""
    order = np.argsort(where, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.concatenate(([True], np.diff(where[order]) > 0))
    return order, before - np.maximum.accumulate(np.where(first, before, 0))


def _merge_short(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Search again among all sequences of a task; those left keep numbers that the task already had."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    lengths = table["length"].to_numpy()
    numbers, where = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
    where = exchange(lengths, where, capacity)
    order, offset = _offsets(lengths, where)
    place = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(place, where, table["place"].to_numpy())
    table = table.take(order)
    for name, values in (("sequence_id", numbers[where[order]]), ("offset", offset), ("place", place[where[order]])):
        table = table.set_column(table.column_names.index(name), name, pa.array(values))
    yield from table.to_batches(max_chunksize=1024)


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
         order: Column | None = None) -> DataFrame:
    """One row per piece with its ids and its place.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's.  A null or empty
    text is a piece that holds only the end id.  Ids of documents may repeat or be
    null.  ``order`` is a long by which the documents should be read (as stored by
    default); ``place`` is its least value in the sequence, so sequences sorted by
    ``place`` follow it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "place", "short"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32
        held: list[tuple] = []  # doc_id, piece, start, ids, place

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray, place: np.ndarray,
                 short: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(pieces), 1024):
                part = pieces[at:at + 1024]
                ids, numbers, starts, tokens, _ = zip(*part)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, id_type), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                    pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                    pa.array(sequence[at:at + 1024]), pa.array(offset[at:at + 1024]),
                    pa.array(place[at:at + 1024]), pa.array(short[at:at + 1024])], names)

        def alone(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            """Pieces that fill a sequence each."""
            nonlocal next_id
            n = len(pieces)
            yield from rows(pieces, next_id + np.arange(n), np.zeros(n, np.int64),
                            np.array([p[4] for p in pieces], np.int64), np.zeros(n, bool))
            next_id += n

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, next_id
            lengths = np.array([len(p[3]) // 4 for p in held], np.int64)
            where = exchange(lengths, best_fit(lengths, capacity), capacity)
            fill = np.bincount(where, lengths)
            place = np.full(len(fill), np.iinfo(np.int64).max)
            np.minimum.at(place, where, np.array([p[4] for p in held], np.int64))
            order, offset = _offsets(lengths, where)
            of = where[order]
            short = fill[of] < capacity
            # Only full sequences are final before the partition ends.
            done = np.ones(len(order), bool) if last else ~short
            yield from rows([held[i] for i in order[done]], next_id + of[done], offset[done], place[of[done]], short[done])
            held = [held[i] for i in np.sort(order[~done])]
            next_id += len(fill)

        limit = BATCH_PIECES
        for batch in batches:
            id_type = batch.column(0).type
            whole = []
            for doc_id, text, place in zip(*batch.columns):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), capacity * 4)):
                    row = (doc_id.as_py(), piece, at // 4, ids[at:at + capacity * 4], place.as_py())
                    (whole if len(row[3]) == capacity * 4 else held).append(row)
                if len(whole) >= 1024:
                    yield from alone(whole)
                    whole = []
                if len(held) >= limit:
                    yield from packed(last=False)
                    limit = len(held) + BATCH_PIECES
            yield from alone(whole)
        if held:
            yield from packed(last=True)

    columns = f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long, place long"
    place = F.monotonically_increasing_id() if order is None else order
    packed = stored(docs.select("doc_id", "text", place.alias("place")).mapInArrow(run, columns + ", short boolean"), "pieces")
    short = packed.filter("short").drop("short")
    tokens = short.agg(F.sum("length")).first()[0] or 0
    merged = (short.repartitionByRange(tokens // (capacity * SHORT_SEQUENCES) + 1, "place", "sequence_id")
              .mapInArrow(lambda batches: _merge_short(batches, capacity), columns))
    return packed.filter("not short").drop("short").union(merged)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
