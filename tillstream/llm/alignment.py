"""Alignment of two tokenizers' tokens over the same text.

Tokens of both tokenizers are intervals of the text's bytes.  Tokens that overlap,
directly or through others, form a group; a group ends where a token of each side
ends.  Groups are found by pointer jumping: every token points to the overlapping
token that reaches farthest to the right, and replacing each pointer by its
target's pointer doubles the distance covered until all tokens of a group point to
its last one.

Neither tokenizer has tokens that reach over the start of a spaced word, so equal
words align equally wherever they stand.  Each process aligns the distinct words of
many texts at once and puts the documents' results together from them.

The last tokens of a group end together and are *linked*.  One of them spells the end
of the other, so the vocabularies bound the pairs that can ever be linked (about one
for every byte of every entry), and a table of all pairs' counts fits in every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.blocks import in_blocks
from tillstream.llm.tokens import tokenizer_file
from tillstream.session import stored

# White space as Unicode has it; Python's \s has four control characters more.
_SPACE = r"[^\S\x1c-\x1f]"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word, or the signs behind one, with the white space before it.  Texts are cut before
# a space or line feed, and between a letter and a sign: no token reaches over these.
WORDS = re.compile(
    rf"(?!\Z){_SPACE}*(?:(?:[^\s{_LETTER}]|[\x1c-\x1f])++|[{_LETTER}]++(?![^\w\s])|[^\S \n\x1c-\x1f]{_SPACE}*+)*+"
    rf"[{_LETTER}]*")
_REACHES_OVER = re.compile(rf"[^▁]▁|\n|[{_LETTER}][^\w\s▁]")
# Bytes of aligned words kept per process before they are dropped and learnt anew.
CACHE_BYTES = 220_000_000


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each token, A's before B's, the number of its group's last B token.

    Takes the ascending byte offsets where the tokens end; both sides end together at last.
    """
    n = len(a_ends)
    over_a = np.searchsorted(b_ends, a_ends)  # the token of the other side that holds the last byte
    over_b = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(b_ends))
    step = np.concatenate([n + over_a, np.where(a_ends[over_b] > b_ends, over_b, n + own)])
    while True:
        further = step[step]
        if np.array_equal(further, step):
            return step - n
        step = further


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece BPE model (B)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(a_path)
        self._a.encode_special_tokens = True  # their names in a text are ordinary text
        self._b = SentencePieceProcessor(model_file=b_path)
        alphabet = _byte_level_alphabet()
        self.a_bytes = [b""] * self._a.get_vocab_size()
        for token, i in self._a.get_vocab().items():
            self.a_bytes[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        self.b_bytes = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            if self._b.is_byte(i):
                self.b_bytes.append(bytes([int(piece[1:-1], 16)]))
                continue
            if _REACHES_OVER.search(piece) and not self._b.is_control(i) and not self._b.is_unknown(i):
                raise ValueError(f"piece {piece!r} reaches over the start of a word")
            self.b_bytes.append(piece.replace("▁", " ").encode())
        self._a_sizes = np.array([*map(len, self.a_bytes)])
        self._b_sizes = np.array([*map(len, self.b_bytes)])
        self.pairs = self._linkable()
        self._forget()

    def _linkable(self) -> np.ndarray:
        """All pairs that can be linked, as ascending ``b * size of A + a``."""
        keys = set()
        for longer, shorter, flip in ((self.a_bytes, self.b_bytes, False), (self.b_bytes, self.a_bytes, True)):
            ends: dict[bytes, list[int]] = {}
            for i, spelling in enumerate(shorter):
                ends.setdefault(spelling, []).append(i)
            for i, spelling in enumerate(longer):
                for k in range(len(spelling)):
                    for j in ends.get(spelling[k:], ()):
                        keys.add(i * len(self.a_bytes) + j if flip else j * len(self.a_bytes) + i)
        return np.array(sorted(keys))

    def _forget(self) -> None:
        self._known: dict[str, tuple[int, int, str, bytes] | None] = {}  # None: a tokenizer changes its bytes
        self._held = 0

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in one sequence of bytes."""
        a_ids = [e.ids for e in self._a.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a space before a text; a line feed takes it, and both are dropped.
        b_ids = [ids[2:] for ids in self._b.encode(["\n" + w for w in words], num_threads=1)]
        if not self._spelled(words, a_ids, b_ids):
            same = [self._spelled([w], [a], [b]) for w, a, b in zip(words, a_ids, b_ids)]
            self._known.update((w, None) for w, s in zip(words, same) if not s)
            words, a_ids, b_ids = ([x for x, s in zip(every, same) if s] for every in (words, a_ids, b_ids))
            if not words:
                return
        n_a, n_b = [*map(len, a_ids)], [*map(len, b_ids)]
        a_all, b_all = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        last = last_of_group(np.cumsum(self._a_sizes[a_all]), np.cumsum(self._b_sizes[b_all]))
        a_last, b_last = last[:len(a_all)], last[len(a_all):]
        a_ends, b_ends = np.append(a_last[1:] != a_last[:-1], True), np.append(b_last[1:] != b_last[:-1], True)
        pairs = np.searchsorted(self.pairs, b_all[b_ends] * len(self.a_bytes) + a_all[a_ends]).astype("<u4").tobytes()
        # Each group's A ids, then its B ids, every id with the sign behind it.
        place = np.concatenate([2 * (np.cumsum(a_ends) - a_ends), 2 * (np.cumsum(b_ends) - b_ends) + 1])
        signs = np.concatenate([np.where(a_ends, "|", ","), np.where(b_ends, ";", ",")])
        word_ends = np.cumsum(n_b) - 1
        signs[len(a_all) + word_ends] = "\n"
        order = np.argsort(place, kind="stable")
        ids = map(str, np.concatenate([a_all, b_all])[order].tolist())
        groups = "".join(chain.from_iterable(zip(ids, signs[order].tolist()))).split("\n")
        done = (4 * np.cumsum(b_ends)[word_ends]).tolist()
        links = [pairs[i:j] for i, j in zip([0, *done], done)]
        self._known.update(zip(words, zip(n_a, n_b, groups, links)))
        self._held += 500 * len(words) + 2 * len(pairs) + 6 * len(place)

    def _spelled(self, words: list[str], a_ids: list[list[int]], b_ids: list[list[int]]) -> bool:
        """Whether both tokenizers' tokens spell each word byte for byte."""
        sizes = [len(w.encode()) for w in words]
        return all(
            b"".join(map(spelling.__getitem__, chain.from_iterable(ids))) == "".join(words).encode()
            and [sum(map(len, map(spelling.__getitem__, i))) for i in ids] == sizes
            for spelling, ids in ((self.a_bytes, a_ids), (self.b_bytes, b_ids)))

    def align(self, texts: Iterable[str | None]) -> list[tuple[int, int, str, bytes]]:
        """For each text: its numbers of A and B tokens, the groups as ``a1,a2|b1;a3|b2,b3``
        and the linked pairs' numbers.

        All are empty for a null or empty text, or one whose bytes a tokenizer changes.
        """
        split = [WORDS.findall(" " + text) if text else [] for text in texts]
        if new := set(chain.from_iterable(split)).difference(self._known):
            if self._held > CACHE_BYTES:
                self._forget()
                new = set(chain.from_iterable(split))
            self._learn(list(new))
        found = []
        for words in split:
            parts = [*map(self._known.__getitem__, words)]
            if not parts or None in parts:
                found.append((0, 0, "", b""))
                continue
            n_a, n_b, groups, links = zip(*parts)
            found.append((sum(n_a), sum(n_b), ";".join(groups), b"".join(links)))
        return found


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(a_path, b_path)


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align every document's tokens: ``doc_id``, ``n_a``, ``n_b``, ``groups``, ``links``.

    ``groups`` spells each group's A and B ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds
    one unsigned 32-bit number per group, the place of its linked pair among
    ``Aligner.pairs``.  Rows stay as they are, repeated or null ids included; a text that
    is null, empty or not spelled byte for byte by both tokenizers has zeros and empty
    values.  Other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = aligner(a_path, b_path)
        names = ["doc_id", "n_a", "n_b", "groups", "links"]
        for batch in batches:
            for start, texts in in_blocks(batch.column(1)):
                n_a, n_b, groups, links = zip(*one.align(texts))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                    pa.array(groups, pa.string()), pa.array(links, pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, groups string, links binary")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each pair: ``pair``, ``n``.  Tasks add up their own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for links in batch.column(0):
                found = np.bincount(np.frombuffer(links.as_py(), "<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents and drop their ``links``.

    ``n_best`` counts the document's links whose pair is the most frequent one of its B
    token in all documents, ties included; ``count_sum`` adds up its links' counts.  The
    counts of all pairs go to every task; see the module's text for their bound.
    """
    one = aligner(a_path, b_path)
    counts = np.zeros(len(one.pairs), np.int64)
    for batch in link_counts(aligned).toArrow().to_batches():
        counts[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    b_token = one.pairs // len(one.a_bytes)
    starts = np.flatnonzero(np.append(True, b_token[1:] != b_token[:-1]))
    most = np.maximum.reduceat(counts, starts)
    best = counts == np.repeat(most, np.diff(np.append(starts, len(counts))))
    shared = aligned.sparkSession.sparkContext.broadcast((counts, best))
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            found = [np.frombuffer(links.as_py(), "<u4") for links in batch.column("links")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept],
                 pa.array([int(np.count_nonzero(best[x])) for x in found], pa.int64()),
                 pa.array([int(counts[x].sum()) for x in found], pa.int64())], [*kept, "n_best", "count_sum"])

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.select(*kept, "links").mapInArrow(run, f"{fields}, n_best long, count_sum long")


def alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Align all documents between two public tokenizers and sum up each one's groups and links."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    n_links = (F.octet_length("links") / 4).cast("long")
    aligned = stored(align(docs, *files).select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"),
        F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links"), "alignment")
    return with_link_counts(aligned, *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
