"""Fast exact encoding with a given tokenizer file.

Tokenizers that split at white space encode every word the same wherever it
stands, so each process keeps the ids of the words it has met and only passes
new ones to the tokenizers library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# Unicode white space other than the line feed; Python's \s has four characters more.
_OTHER_SPACE = "\t\x0b-\r \x85\xa0  -     　"
_SPACE = "\n" + _OTHER_SPACE
# A word takes the one space before it along; other white space stands alone.
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_UNUSUAL = re.compile(f"[{_OTHER_SPACE}]")
# Letters with maybe some signs behind them: what tokenizers split into just these two.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-^`{-~]*)")
# Stands between words that are encoded together; a word that holds it goes alone.
_MARK = "~"
# Words kept per process, about 200 bytes each.
CACHED_WORDS = 1_000_000


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._words: dict[str, bytes | None] = {}  # by word, with the space before it
        self._chunks: dict[str, bytes] = {}
        mark = self._ids([" " + _MARK])[0]
        self._mark = mark[0] if len(mark) == 1 else None
        self._spell = self._spelling()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _spelling(self) -> Callable[[str], str] | None:
        """How the tokenizer hands a word of letters to its model, found by trying; None if in no known way.

        Byte-level models take a character for every byte; the words come with the space
        before them or in lower case.
        """
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in set(plain)]
        signs = {b: 256 + i for i, b in enumerate(moved)}
        tried = ["a", "The", "Unbelievably", "déjà", "ÜBERGRÖSSE", "straße", "Ñandú", "xqzjk"]
        want = [i.tolist() for i in self._ids([" " + w for w in tried])]
        whole = [i.tolist() for i in self._ids([f" {w},.!)" for w in tried])]
        behind = self._ids([",.!)"])[0].tolist()
        for form in (lambda w: " " + w, str.lower):
            before = form("").translate(signs)

            def spell(word: str, form: Callable[[str], str] = form, before: str = before) -> str:
                if word.isascii():
                    return before + word if before else form(word)
                return form(word).encode().decode("latin-1").translate(signs)
            found = [[t.id for t in self._tokenizer.model.tokenize(spell(w))] for w in tried]
            if found == want and [ids + behind for ids in found] == whole:
                return spell
        return None

    def _learn_plain(self, words: set[str]) -> set[str]:
        """Add the ids of spaced words of letters, by the model alone, which is faster; returns the other words."""
        if self._spell is None:
            return words
        known, tails, spell, tokenize = self._words, self._chunks, self._spell, self._tokenizer.model.tokenize
        rest = set()
        for word in words:
            parts = _PLAIN.fullmatch(word)
            if not parts:
                rest.add(word)
                continue
            letters, signs = parts.groups()
            ids = known.get(letters)
            if ids is None:
                ids = array("I", [t.id for t in tokenize(spell(letters))]).tobytes()
                known[letters] = ids
            if signs:
                known[word] = ids + (tails.get(signs) or self._chunk_ids([signs]))
        return rest

    def _learn(self, known: dict[str, bytes | None], words: Iterable[str], spelled: Callable[[str], str]) -> None:
        """Add the ids of new words, many of which are encoded as one text."""
        together, alone = [], []
        for word in words:
            (alone if self._mark is None or _MARK in word else together).append(word)
        for at in range(0, len(together), 512):
            part = together[at:at + 512]
            ids = self._ids(["".join([spelled(w) + " " + _MARK for w in part])])[0]
            ends = np.flatnonzero(ids == self._mark).tolist()
            if len(ends) != len(part):
                alone += part
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(part, ends):
                known[word] = data[4 * start:4 * end]
                start = end + 1
        for word, ids in zip(alone, self._ids([spelled(w) for w in alone])):
            known[word] = ids.tobytes()

    def _room(self, known: dict, new: set[str], words: Iterable[str]) -> set[str]:
        if len(known) + len(new) <= CACHED_WORDS:
            return new
        known.clear()
        return set(words)

    def encode(self, text: str) -> bytes:
        """The ids of a text, without any special tokens added."""
        spaced = text.replace("\n", " \n")
        if "  " not in spaced and "\n \n" not in spaced and spaced[-1:] not in (" ", "\n"):
            first, *words = spaced.split(" ")
            if new := set(words).difference(self._words):
                new = self._room(self._words, new, words)
                new = self._learn_plain(new)
                unusual = {w for w in new if _UNUSUAL.search(w)}
                self._words.update(dict.fromkeys(unusual))
                self._learn(self._words, new - unusual, lambda w: w if w[0] == "\n" else " " + w)
            found = [*map(self._words.__getitem__, words)]
            if None not in found and not _UNUSUAL.search(first):
                return self._chunk_ids([first] if first else []) + b"".join(found)
        return self._chunk_ids(_CHUNKS.findall(text))

    def _chunk_ids(self, chunks: list[str]) -> bytes:
        """The ids of words and runs of white space, each as it stands in the text."""
        if new := set(chunks).difference(self._chunks):
            new = self._room(self._chunks, new, chunks)
            for chunk, ids in zip(new, self._ids(list(new))):
                self._chunks[chunk] = ids.tobytes()
        return b"".join(map(self._chunks.__getitem__, chunks))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
