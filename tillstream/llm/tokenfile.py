"""Token files: documents' ids in separate Zstandard frames behind a seek table.

A file holds, in document order:

* one frame per group of whole documents: their ids as little-endian unsigned
  32-bit integers;
* a skippable frame with the index: document id, number of ids and frame;
* the seek table of the Zstandard seekable format: each frame's compressed and
  plain size and the low half of its XXH64 checksum.

Any Zstandard program unpacks the whole file.  A reader that wants some documents
reads the end of the file and then only the frames that hold them.

Tasks write files under names of their own and report them in a manifest that
Spark commits, so a file left by a lost or repeated task is never read.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillstream.llm.tokens import encoder, tokenizer_file
from tillstream.session import checkpoint_root, stored

FRAME_BYTES = 1 << 18
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


def write(out: io.IOBase, documents: Iterator[tuple[object, bytes]], id_type: pa.DataType) -> tuple[int, int]:
    """Write (document id, id bytes) pairs as one token file; returns documents and ids."""
    packer = zstandard.ZstdCompressor(level=3)
    entries, keys, counts, frames = [], [], [], []
    held: list[bytes] = []

    def close() -> None:
        plain = b"".join(held)
        packed = packer.compress(plain)
        out.write(packed)
        entries.append(_ENTRY.pack(len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        held.clear()

    size = 0
    for key, ids in documents:
        keys.append(key)
        counts.append(len(ids) // 4)
        frames.append(len(entries))
        held.append(ids)
        size += len(ids)
        if size >= FRAME_BYTES:
            close()
            size = 0
    if held:
        close()
    index = pa.record_batch([pa.array(keys, id_type), pa.array(counts, pa.int64()), pa.array(frames, pa.int32())],
                            ["doc_id", "n_tokens", "frame"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as stream:
        stream.write_batch(index)
    body = packer.compress(sink.getvalue().to_pybytes())
    out.write(struct.pack("<II", INDEX_MAGIC, len(body)) + body)
    # The index counts as a frame without content, so that offsets add up.
    entries.append(_ENTRY.pack(8 + len(body), 0, 0))
    table = b"".join(entries) + _FOOTER.pack(len(entries), WITH_CHECKSUMS, FOOTER_MAGIC)
    out.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)
    return len(keys), sum(counts)


def read(source: pa.NativeFile, wanted: set | None = None) -> Iterator[tuple[object, bytes]]:
    """(document id, id bytes) of the wanted documents, or of all, in file order.

    Raises ValueError where a frame doesn't match its checksum.
    """
    size = source.size()
    count, _, magic = _FOOTER.unpack(source.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != FOOTER_MAGIC:
        raise ValueError("not a token file: the seek table is missing")
    table = source.read_at(count * _ENTRY.size, size - _FOOTER.size - count * _ENTRY.size)
    entries = list(_ENTRY.iter_unpack(table))
    starts = [0]
    for packed, _, _ in entries:
        starts.append(starts[-1] + packed)
    unpacker = zstandard.ZstdDecompressor()
    body = source.read_at(entries[-1][0] - 8, starts[-2] + 8)
    index = pa.ipc.open_stream(unpacker.decompress(body)).read_all()
    loaded, plain, at = -1, b"", 0
    needed = None if wanted is None else {
        f for k, f in zip(index["doc_id"].to_pylist(), index["frame"].to_pylist()) if k in wanted}
    for batch in index.to_batches(max_chunksize=4096):
        for key, n, frame in zip(*(c.to_pylist() for c in batch.columns)):
            if needed is not None and frame not in needed:
                continue
            if frame != loaded:
                packed, full, check = entries[frame]
                plain = unpacker.decompress(source.read_at(packed, starts[frame]), max_output_size=full)
                if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != check:
                    raise ValueError(f"frame {frame} is damaged")
                loaded, at = frame, 0
            if wanted is None or key in wanted:
                yield key, plain[at:at + 4 * n]
            at += 4 * n


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode the documents into token files in ascending id order; returns the manifest.

    One row per file: ``path``, ``part`` (files in order), ``n_docs``, ``n_tokens``
    and ``start``, the ids of all files before it.  A null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = struct.pack("<I", end_id)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part = TaskContext.get().partitionId()

        def documents() -> Iterator[tuple[object, bytes]]:
            batch = first
            while batch is not None:
                for key, text in zip(batch.column(0), batch.column(1)):
                    yield key.as_py(), encode(text.as_py() or "") + end
                batch = next(batches, None)

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            n_docs, n_tokens = write(out, documents(), first.column(0).type)
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "part": part, "n_docs": n_docs, "n_tokens": n_tokens}])

    written = stored(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                     .mapInArrow(run, "path string, part long, n_docs long, n_tokens long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame, id_type: str = "long") -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every stored document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                start, rows, size = row["start"], [], 0
                with store.open_input_file(path) as source:
                    for key, ids in read(source):
                        rows.append({"doc_id": key, "start": start, "ids": ids})
                        start += len(ids) // 4
                        size += len(ids)
                        if size > 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    spread = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(run, f"doc_id {id_type}, start long, ids binary")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and sum up each one's ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    manifest = write_tokens(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_tokens(manifest, docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
